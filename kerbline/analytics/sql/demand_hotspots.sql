WITH RECURSIVE
points AS (
    SELECT lat, lon, count(*) AS weight, min(request_id) AS id FROM requests WHERE error IS NULL GROUP BY ALL),
links AS (
    SELECT a.id AS here, b.id AS there, b.weight
    FROM points AS a, points AS b
    WHERE 2 * 6371008.8 * asin(least(1, sqrt(
              sin(radians(b.lat - a.lat) / 2) ^ 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 100),
counted AS (
    SELECT here AS id, sum(weight)::BIGINT AS neighbours FROM links GROUP BY here),
reached AS (
    SELECT id AS seed, id FROM counted WHERE neighbours >= 20
    UNION
    SELECT seed, there FROM reached JOIN counted USING (id) JOIN links ON here = id WHERE neighbours >= 20)
SELECT request_id, neighbours, neighbours >= 20 AS is_core, hotspot_id
FROM requests JOIN points USING (lat, lon) JOIN counted USING (id)
LEFT JOIN (SELECT id, min(seed) AS hotspot_id FROM reached GROUP BY id) USING (id)
