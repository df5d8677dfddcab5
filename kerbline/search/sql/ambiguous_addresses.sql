SELECT place AS address, lat, lon, count(*) AS points, max(2 * 6371008.8 * asin(least(1, sqrt(
           sin(radians(latitude - lat) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2)))) AS farthest_meters
FROM (SELECT DISTINCT trim(regexp_replace(upper(address), '[ \t\r\n]+', ' ', 'g'), ' ') AS place,
             lat AS latitude, lon AS longitude
      FROM gazetteer
      WHERE abs(lat) <= 90 AND abs(lon) <= 180)
JOIN places USING (place)
GROUP BY place, lat, lon
HAVING farthest_meters > 500
