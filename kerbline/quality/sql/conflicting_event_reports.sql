SELECT spaceid, event_timestamp, count(*) AS reports, count(DISTINCT [occupancystate]) AS states,
       first(occupancystate ORDER BY landed_at, occupancystate) AS kept_state,
       first(occupancystate ORDER BY landed_at DESC, occupancystate) AS latest_state,
       max(landed_at) AS last_landed, kept_state IS DISTINCT FROM latest_state AS correction_ignored
FROM reports
WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY spaceid, event_timestamp
HAVING states > 1
