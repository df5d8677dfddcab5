SELECT request_id, lat, lon, error FROM requests
