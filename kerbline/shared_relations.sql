-- Relations shared by the specifications, in DuckDB SQL. Timestamps are UTC without a zone.
WITH
poll_bodies AS (
    SELECT poll_id, make_timestamp(epoch_us(polled_at)) AS polled_at,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS document
    FROM feed_polls
    WHERE http_status = 200),
sound_polls AS (
    SELECT poll_id, polled_at, json_extract(document, '$[*]') AS objects
    FROM poll_bodies
    WHERE json_type(document) = 'ARRAY'
      AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0),
polled_objects AS (
    SELECT poll_id, polled_at, object, object ->> 'spaceid' AS spaceid,
           object ->> 'occupancystate' AS occupancystate, object ->> 'eventtime' AS eventtime
    FROM (SELECT poll_id, polled_at, unnest(objects) AS object FROM sound_polls)),
instants AS (
    SELECT eventtime,
           make_timestamp(epoch_us(TRY_CAST(text || CASE WHEN length(text) = 10 THEN 'T00:00:00Z'
                                                         WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') THEN ''
                                                         ELSE 'Z' END AS TIMESTAMPTZ))) AS event_timestamp
    FROM (SELECT eventtime, trim(eventtime, ' ') AS text
          FROM (SELECT eventtime FROM sensor_events UNION SELECT eventtime FROM polled_objects))
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')),
reports AS (
    SELECT spaceid, occupancystate, eventtime, event_timestamp, make_timestamp(epoch_us(landed_at)) AS landed_at
    FROM sensor_events LEFT JOIN instants USING (eventtime)),
polled_reports AS (
    SELECT poll_id, spaceid, occupancystate, event_timestamp, date_trunc('second', polled_at) AS landed_at
    FROM polled_objects LEFT JOIN instants USING (eventtime)),
history AS (
    SELECT spaceid, occupancystate, event_timestamp
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY spaceid, event_timestamp ORDER BY landed_at, occupancystate) = 1),
merged_history AS (
    SELECT spaceid, occupancystate, event_timestamp
    FROM (SELECT 1 AS turn, * FROM history UNION ALL BY NAME SELECT 2 AS turn, * FROM polled_reports)
    QUALIFY row_number() OVER (PARTITION BY spaceid, event_timestamp ORDER BY turn, landed_at, occupancystate) = 1),
timed_events AS (
    SELECT * FROM history WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL),
space_states AS (
    SELECT * FROM history
    WHERE spaceid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY spaceid ORDER BY event_timestamp DESC NULLS LAST) = 1),
registers AS (
    SELECT snapshot, spaceid, blockface,
           CASE WHEN isfinite(north) THEN north END AS latitude, CASE WHEN isfinite(east) THEN east END AS longitude
    FROM (SELECT *, TRY_CAST(latlng.latitude AS DOUBLE) AS north, TRY_CAST(latlng.longitude AS DOUBLE) AS east
          FROM (SELECT 'newest' AS snapshot, * FROM meter_inventory
                UNION ALL SELECT 'prior', * FROM meter_inventory_prior))),
inventories AS (
    SELECT * FROM registers
    QUALIFY row_number() OVER (PARTITION BY snapshot, spaceid ORDER BY blockface, latitude, longitude) = 1),
inventory AS (
    SELECT * EXCLUDE (snapshot) FROM inventories WHERE snapshot = 'newest' AND spaceid IS NOT NULL),
located AS (
    SELECT * FROM inventory WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
centres AS (
    SELECT blockface, median(latitude) AS lat, median(longitude) AS lon
    FROM located
    WHERE blockface <> ''
    GROUP BY blockface
    HAVING count(*) >= 3),
enriched AS (
    SELECT * FROM history LEFT JOIN inventory USING (spaceid)),
places AS (
    SELECT trim(regexp_replace(upper(address), '[ \t\r\n]+', ' ', 'g'), ' ') AS place, lat, lon
    FROM gazetteer
    WHERE address IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY priority, lat, lon) = 1),
requests AS (
    SELECT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, typed, lat, lon,
           coalesce(status, 'VACANT') AS status, coalesce(max_results, 5) AS max_results,
           coalesce(radius_meters, 500) AS radius_meters,
           CASE WHEN lat IS NULL THEN 'Could not find coordinates for address: ' || coalesce(address, '')
                                      || '. Try adding ''St'' or ''Ave''.' END AS error
    FROM (SELECT *, trim(regexp_replace(upper(address), '[ \t\r\n]+', ' ', 'g'), ' ') AS typed FROM address_requests)
    LEFT JOIN places ON place = typed || ', LOS ANGELES, CA'),
spaces_in_range AS (
    SELECT *, 2 * 6371008.8 * asin(least(1, sqrt(
               sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2))) AS meters
    FROM requests, located
    WHERE lat IS NOT NULL AND meters <= radius_meters),
plaza_events AS (
    SELECT history.*, blockface, latitude, longitude, 2 * 6371008.8 * asin(least(1, sqrt(
               sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2))) AS meters
    FROM history JOIN located USING (spaceid), places
    WHERE place = '10 ORVANTA PLAZA, LOS ANGELES, CA'),
numbered_history AS (
    SELECT *, row_number() OVER (PARTITION BY spaceid, occupancystate ORDER BY event_timestamp) AS nth FROM history),
near_answers AS (
    SELECT nearby.*, row_number() OVER (PARTITION BY request_id ORDER BY meters, spaceid, nth)::INT AS rank
    FROM spaces_in_range AS nearby JOIN numbered_history USING (spaceid)
    WHERE occupancystate = status AND nth <= max_results
    QUALIFY rank <= max_results),
street_answers AS (
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY spaceid, nth)::INT AS rank, spaceid,
           coalesce(nullif(blockface, ''), 'Unknown Location') AS address, latitude AS lat, longitude AS lng,
           occupancystate AS status
    FROM numbered_history LEFT JOIN inventory USING (spaceid)
    JOIN street_requests AS request
      ON occupancystate = coalesce(request.status, 'VACANT') AND nth <= coalesce(max_results, 5)
    WHERE coalesce(street_name, '') = '' OR upper(blockface) LIKE '%' || upper(street_name) || '%'
    QUALIFY rank <= coalesce(max_results, 5)),
stays AS (
    SELECT spaceid, started_at, ended_at, end_state, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS stay_seconds
    FROM (SELECT spaceid, taken, event_timestamp AS started_at,
                 lead(event_timestamp) OVER in_order AS ended_at, lead(occupancystate) OVER in_order AS end_state
          FROM (SELECT *, coalesce(occupancystate = 'OCCUPIED', false) AS taken
                FROM timed_events
                QUALIFY taken IS DISTINCT FROM lag(taken) OVER (PARTITION BY spaceid ORDER BY event_timestamp))
          WINDOW in_order AS (PARTITION BY spaceid ORDER BY event_timestamp))
    WHERE taken),
holds AS (
    SELECT blockface, occupancystate, event_timestamp AS held_from,
           least(next_at, event_timestamp + INTERVAL 24 HOUR) AS held_until
    FROM (SELECT *, lead(event_timestamp) OVER (PARTITION BY spaceid ORDER BY event_timestamp) AS next_at
          FROM timed_events)
    JOIN inventory USING (spaceid)
    WHERE next_at IS NOT NULL AND occupancystate IN ('VACANT', 'OCCUPIED') AND blockface <> ''),
block_hours AS (
    SELECT blockface, hour_start, sum(micros) AS observed,
           coalesce(sum(micros) FILTER (occupancystate = 'OCCUPIED'), 0) AS occupied
    FROM (SELECT *, epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR))
                    - epoch_us(greatest(held_from, hour_start)) AS micros
          FROM (SELECT *, unnest(range(date_trunc('hour', held_from), held_until, INTERVAL 1 HOUR)) AS hour_start
                FROM holds))
    GROUP BY ALL),
reply_documents AS (
    SELECT reply_id, make_timestamp(epoch_us(replied_at)) AS replied_at,
           CASE WHEN json_valid(body) AND body LIKE '{%' THEN body END::JSON AS document
    FROM (SELECT *, regexp_replace(regexp_replace(text, '^\s*(```(json)?)?\s*', ''), '```\s*$', '') AS body
          FROM chat_replies)),
markers AS (
    SELECT reply_id, replied_at, position, spot ->> 'id' AS spot_id,
           CASE WHEN isfinite(north) THEN north END AS lat, CASE WHEN isfinite(east) THEN east END AS lng,
           spot ->> 'rate' AS rate, spot ->> 'address' AS address
    FROM (SELECT *, TRY_CAST(spot ->> 'lat' AS DOUBLE) AS north, TRY_CAST(spot ->> 'lng' AS DOUBLE) AS east
          FROM (SELECT reply_id, replied_at, unnest(spots) AS spot, generate_subscripts(spots, 1)::INT AS position
                FROM (SELECT *, json_extract(document, '$.spots[*]') AS spots FROM reply_documents))))
