WITH met AS (
    SELECT DISTINCT request_id, true AS is_met
    FROM spaces_in_range AS nearby
    ASOF JOIN timed_events AS seen ON nearby.spaceid = seen.spaceid AND requested_at >= event_timestamp
    WHERE occupancystate = 'VACANT')
SELECT typed AS address, count(*) AS requests, count(*) - count(is_met) AS unmet, unmet / count(*) AS unmet_share
FROM requests LEFT JOIN met USING (request_id)
WHERE status = 'VACANT' AND error IS NULL
GROUP BY typed
