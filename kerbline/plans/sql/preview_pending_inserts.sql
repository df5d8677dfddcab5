SELECT spaceid, event_timestamp,
       CASE WHEN EXISTS (SELECT 1 FROM history AS kept
                         WHERE kept.spaceid IS NOT DISTINCT FROM incoming.spaceid
                           AND kept.event_timestamp IS NOT DISTINCT FROM incoming.event_timestamp)
            THEN 'null_key_repeat' ELSE 'new' END AS reason,
       copies
FROM (SELECT spaceid, event_timestamp, count(*) AS copies FROM polled_reports GROUP BY ALL) AS incoming
ANTI JOIN history USING (spaceid, event_timestamp)
