SELECT landed_at, strftime(landed_at, '%Y%m%d_%H%M%S') AS batch, count(*) AS raw_rows,
       ((epoch_us(max(landed_at) OVER ()) - epoch_us(landed_at)) // 86400000000)::INT AS age_days,
       age_days < 30 AS retained
FROM reports
GROUP BY landed_at
