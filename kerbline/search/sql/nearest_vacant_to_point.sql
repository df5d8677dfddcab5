SELECT row_number() OVER (ORDER BY meters, spaceid)::INT AS rank, spaceid,
       coalesce(nullif(blockface, ''), 'Unknown') AS address, latitude AS lat, longitude AS lng,
       round(meters, 1) AS distance_meters, event_timestamp
FROM (SELECT *, 2 * 6371008.8 * asin(least(1, sqrt(
                 sin(radians(latitude - 34.05) / 2) ^ 2
                 + cos(radians(34.05)) * cos(radians(latitude)) * sin(radians(longitude + 118.251) / 2) ^ 2))) AS meters
      FROM located JOIN space_states USING (spaceid))
WHERE occupancystate = 'VACANT' AND meters <= 500
QUALIFY rank <= 5
