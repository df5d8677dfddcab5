WITH candidates AS (
    SELECT 1 AS call_no, 5 AS wanted, spaceid, event_timestamp,
           coalesce(nullif(blockface, ''), 'Unknown Location') AS address, NULL::DOUBLE AS meters
    FROM enriched WHERE occupancystate = 'VACANT'
    UNION ALL
    SELECT 2, 10, spaceid, event_timestamp, blockface, NULL
    FROM enriched WHERE occupancystate = 'OCCUPIED' AND upper(blockface) LIKE '%O''%'
    UNION ALL
    SELECT DISTINCT 3, 5, NULL::VARCHAR, NULL::TIMESTAMP, blockface, NULL::DOUBLE
    FROM enriched WHERE blockface IS NOT NULL
    UNION ALL
    SELECT 4, 5, spaceid, event_timestamp, coalesce(nullif(blockface, ''), 'Unknown'), meters
    FROM plaza_events WHERE occupancystate = 'VACANT' AND meters <= 500
    UNION ALL
    SELECT 5, 3, spaceid, event_timestamp, coalesce(nullif(blockface, ''), 'Unknown'), meters
    FROM plaza_events WHERE occupancystate = 'OCCUPIED' AND meters <= 250)
SELECT call_no,
       row_number() OVER (PARTITION BY call_no ORDER BY meters, spaceid, event_timestamp, address)::INT AS rank,
       spaceid, address, round(meters, 1) AS distance_meters
FROM candidates
QUALIFY rank <= wanted
