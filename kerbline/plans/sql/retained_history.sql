SELECT spaceid, occupancystate, event_timestamp
FROM reports
WHERE landed_at > (SELECT max(landed_at) FROM reports) - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY spaceid, event_timestamp ORDER BY landed_at, occupancystate) = 1
