SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end)::INT AS missed_hours,
       (SELECT count(*) FROM history WHERE event_timestamp >= gap_start AND event_timestamp < gap_end)
           AS recovered_events
FROM (SELECT polled + INTERVAL 1 HOUR AS gap_start, lead(polled) OVER (ORDER BY polled) AS gap_end
      FROM (SELECT DISTINCT date_trunc('hour', landed_at) AS polled FROM reports))
WHERE gap_end > gap_start
