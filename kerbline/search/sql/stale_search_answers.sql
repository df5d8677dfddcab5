SELECT request_id, count(*) AS results, count(DISTINCT spaceid) AS distinct_spaces,
       count(DISTINCT spaceid) FILTER (occupancystate IS DISTINCT FROM status) AS stale_spaces
FROM near_answers JOIN space_states USING (spaceid)
GROUP BY request_id
