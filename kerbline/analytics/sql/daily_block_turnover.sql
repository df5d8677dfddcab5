SELECT blockface, started_at::DATE AS day, count(*) AS arrivals, count(DISTINCT spaceid) AS spaces_used,
       arrivals / spaces_used AS turnover, median(stay_seconds) AS median_stay_seconds
FROM stays JOIN inventory USING (spaceid)
WHERE blockface <> ''
GROUP BY blockface, day
