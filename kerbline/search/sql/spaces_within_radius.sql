SELECT request_id, spaceid, meters AS distance_meters
FROM spaces_in_range JOIN space_states USING (spaceid)
WHERE occupancystate = status
