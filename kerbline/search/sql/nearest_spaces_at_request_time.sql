SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY meters, nearby.spaceid)::INT AS rank,
       nearby.spaceid, round(meters, 1) AS distance_meters, event_timestamp
FROM spaces_in_range AS nearby
ASOF JOIN timed_events AS seen ON nearby.spaceid = seen.spaceid AND requested_at >= event_timestamp
WHERE occupancystate = status
QUALIFY rank <= max_results
