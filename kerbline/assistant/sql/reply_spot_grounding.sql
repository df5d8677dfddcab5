WITH
nearest AS (
    SELECT lat, lng, spaceid, 2 * 6371008.8 * asin(least(1, sqrt(
               sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2))) AS meters
    FROM (SELECT DISTINCT lat, lng FROM markers WHERE abs(lat) <= 90 AND abs(lng) <= 180), located
    WHERE meters <= 10
    QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY meters, spaceid) = 1),
placed AS (
    SELECT * FROM markers LEFT JOIN nearest USING (lat, lng))
SELECT reply_id, position, placed.spaceid,
       CASE WHEN NOT coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) THEN 'no_point'
            WHEN placed.spaceid IS NULL THEN 'no_meter' WHEN event_timestamp IS NULL THEN 'no_reading'
            WHEN occupancystate = 'VACANT' THEN 'vacant' ELSE 'not_vacant' END AS verdict
FROM placed
ASOF LEFT JOIN timed_events AS seen ON placed.spaceid = seen.spaceid AND replied_at >= event_timestamp
