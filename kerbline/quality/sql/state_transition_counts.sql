SELECT from_state, occupancystate AS to_state, count(*) AS transitions, count(DISTINCT spaceid) AS spaces,
       avg(micros) / 1e6 AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM (SELECT *, lag(occupancystate) OVER in_order AS from_state,
             epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order) AS micros
      FROM timed_events
      WINDOW in_order AS (PARTITION BY spaceid ORDER BY event_timestamp))
WHERE micros IS NOT NULL
GROUP BY from_state, to_state
