SELECT request_id, rank, spaceid, coalesce(nullif(blockface, ''), 'Unknown') AS address, latitude AS lat,
       longitude AS lng, round(meters, 1) AS distance_meters, status, error
FROM near_answers
UNION ALL BY NAME
SELECT request_id, 0 AS rank, error FROM requests WHERE error IS NOT NULL
