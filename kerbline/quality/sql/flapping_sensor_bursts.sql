WITH
linked AS (
    SELECT *, coalesce(event_timestamp <= lag(event_timestamp) OVER in_order + INTERVAL 60 SECOND, false) AS follows,
           occupancystate IS DISTINCT FROM lag(occupancystate) OVER in_order AS changed
    FROM timed_events
    WINDOW in_order AS (PARTITION BY spaceid ORDER BY event_timestamp)),
numbered AS (
    SELECT *, sum((NOT follows)::INT) OVER (PARTITION BY spaceid ORDER BY event_timestamp) AS burst FROM linked)
SELECT spaceid, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (follows AND changed) AS state_changes
FROM numbered
GROUP BY spaceid, burst
HAVING state_changes >= 10
