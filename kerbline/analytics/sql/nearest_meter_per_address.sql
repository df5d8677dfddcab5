WITH nearest AS (
    SELECT place, min({'meters': 2 * 6371008.8 * asin(least(1, sqrt(
                           sin(radians(latitude - lat) / 2) ^ 2
                           + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2))),
                       'spaceid': spaceid}) AS best
    FROM places, located
    GROUP BY place)
SELECT place AS address, best.spaceid AS spaceid, best.meters AS distance_meters
FROM places LEFT JOIN nearest USING (place)
