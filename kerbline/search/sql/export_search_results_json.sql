SELECT search_id, coalesce(spot_count, 0) AS spot_count, coalesce(document, '[]') AS document
FROM street_requests
LEFT JOIN (SELECT search_id, count(*)::INT AS spot_count,
                  to_json(list(struct_pack(spaceid, address, lat, lng, status) ORDER BY rank))::VARCHAR AS document
           FROM street_answers GROUP BY search_id) USING (search_id)
