SELECT zoom::INT AS zoom,
       greatest(0, least(2 ^ zoom - 1, floor(2 ^ zoom * (longitude + 180) / 360)))::INT AS tile_x,
       greatest(0, least(2 ^ zoom - 1, floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)))::INT
           AS tile_y,
       count(*) AS spaces,
       count(*) FILTER (occupancystate = 'VACANT') AS vacant, count(*) FILTER (occupancystate = 'OCCUPIED') AS occupied,
       avg(latitude) AS marker_lat, avg(longitude) AS marker_lng
FROM located LEFT JOIN space_states USING (spaceid), range(12, 16) AS zooms(zoom)
GROUP BY ALL
