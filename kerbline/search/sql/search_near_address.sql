SELECT row_number() OVER (ORDER BY meters, spaceid, event_timestamp)::INT AS rank, spaceid,
       coalesce(nullif(blockface, ''), 'Unknown') AS address, latitude AS lat, longitude AS lng,
       round(meters, 1) AS distance_meters, occupancystate AS status
FROM plaza_events
WHERE occupancystate = 'VACANT' AND meters <= 500
QUALIFY rank <= 5
