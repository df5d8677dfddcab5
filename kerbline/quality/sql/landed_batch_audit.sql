WITH
batches AS (
    SELECT landed_at, lag(landed_at) OVER (ORDER BY landed_at) AS previous, count(*) AS raw_rows,
           count(*) - count(event_timestamp) AS unreadable_rows
    FROM reports
    GROUP BY landed_at),
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY spaceid, event_timestamp ORDER BY landed_at) = 1 AS is_new
    FROM (SELECT DISTINCT spaceid, event_timestamp, landed_at FROM reports))
SELECT landed_at, raw_rows, count(*) FILTER (is_new) AS new_keys, count(*) FILTER (NOT is_new) AS resent_keys,
       raw_rows - count(*) AS repeated_rows, count(*) FILTER (is_new AND event_timestamp < previous) AS late_keys,
       unreadable_rows
FROM batches JOIN sightings USING (landed_at)
GROUP BY landed_at, raw_rows, unreadable_rows
