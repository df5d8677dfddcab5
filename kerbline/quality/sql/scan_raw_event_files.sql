SELECT poll_id, CASE WHEN objects IS NULL THEN 'corrupt' WHEN len(objects) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       coalesce(records, 0) AS records, coalesce(missing_ids, 0) AS missing_ids,
       coalesce(unreadable_times, 0) AS unreadable_times, coalesce(other_states, 0) AS other_states
FROM poll_bodies LEFT JOIN sound_polls USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS records, count(*) - count(spaceid) AS missing_ids,
                  count(*) - count(event_timestamp) AS unreadable_times,
                  count(*) - count(*) FILTER (occupancystate IN ('VACANT', 'OCCUPIED')) AS other_states
           FROM polled_reports GROUP BY poll_id) USING (poll_id)
