WITH daily AS (
    SELECT blockface, hour_start::DATE AS day, sum(observed) AS micros, sum(occupied) / sum(observed) AS rate
    FROM block_hours
    GROUP BY ALL)
SELECT today.day, row_number() OVER (PARTITION BY today.day ORDER BY today.rate DESC, today.blockface)::INT AS rank,
       today.blockface, today.rate AS occupancy_rate, earlier.rate AS week_before_rate
FROM daily AS today LEFT JOIN daily AS earlier ON earlier.blockface = today.blockface AND earlier.day = today.day - 7
WHERE today.micros >= 86400e6
QUALIFY rank <= 10
