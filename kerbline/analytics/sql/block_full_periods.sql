WITH
borders AS (
    SELECT blockface, occupancystate, held_from AS instant, 1 AS step FROM holds
    UNION ALL SELECT blockface, occupancystate, held_until, -1 FROM holds),
counts AS (
    SELECT blockface, instant, lead(instant) OVER in_order AS next_instant,
           sum(sum(step * (occupancystate = 'OCCUPIED')::INT)) OVER in_order AS taken,
           sum(sum(step * (occupancystate = 'VACANT')::INT)) OVER in_order AS free
    FROM borders
    GROUP BY blockface, instant
    WINDOW in_order AS (PARTITION BY blockface ORDER BY instant)),
numbered AS (
    SELECT *, sum((taken = 0 OR free > 0)::INT) OVER (PARTITION BY blockface ORDER BY instant) AS spell FROM counts)
SELECT blockface, min(instant) AS full_from, max(next_instant) AS full_until, max(taken)::BIGINT AS peak_occupied
FROM numbered
WHERE taken > 0 AND free = 0
GROUP BY blockface, spell
