WITH
measured AS (
    SELECT *, count(*) OVER (PARTITION BY latitude, longitude) AS sharing,
           CASE WHEN lat IS NOT NULL AND abs(latitude) <= 90 THEN 2 * 6371008.8 * asin(least(1, sqrt(
               sin(radians(lat - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2))) END AS meters
    FROM inventory LEFT JOIN centres USING (blockface))
SELECT spaceid,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN meters > 500 THEN 'far_from_block' WHEN sharing > 1 THEN 'shared_point' END AS problem,
       CASE WHEN problem = 'far_from_block' THEN meters END AS meters_from_block
FROM measured
WHERE problem IS NOT NULL
