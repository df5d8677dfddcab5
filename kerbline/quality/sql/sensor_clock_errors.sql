SELECT spaceid, count(*) AS reports,
       count(*) FILTER (event_timestamp > landed_at + INTERVAL 1 HOUR) AS future_reports,
       count(*) FILTER (event_timestamp < landed_at - INTERVAL 365 DAY) AS ancient_reports,
       max(event_timestamp) FILTER (event_timestamp > landed_at + INTERVAL 1 HOUR) AS frozen_until
FROM reports
WHERE spaceid IS NOT NULL
GROUP BY spaceid
HAVING future_reports + ancient_reports > 0
