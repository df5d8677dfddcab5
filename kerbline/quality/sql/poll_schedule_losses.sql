WITH
polls AS (
    SELECT interval_minutes, day,
           unnest(range(day::TIMESTAMP, day + INTERVAL 1 DAY, to_minutes(interval_minutes))) AS polled_at
    FROM (SELECT DISTINCT landed_at::DATE AS day FROM reports), (VALUES (60), (15)) AS schedules(interval_minutes)),
replayed AS (
    SELECT interval_minutes, day, polled_at, least(count(event_timestamp), 1000) AS returned,
           count(*) FILTER (event_timestamp > polled_at - to_minutes(interval_minutes)) AS fresh
    FROM polls LEFT JOIN history ON event_timestamp <= polled_at
    GROUP BY interval_minutes, day, polled_at)
SELECT interval_minutes, day, sum(fresh)::BIGINT AS fresh_events,
       sum(greatest(fresh - returned, 0))::BIGINT AS lost_events,
       sum(greatest(returned - fresh, 0))::BIGINT AS repeated_events,
       count(*) FILTER (fresh > returned) AS lossy_polls, max(fresh) AS needed_limit
FROM replayed
GROUP BY ALL
