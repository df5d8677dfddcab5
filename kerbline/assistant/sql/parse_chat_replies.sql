SELECT reply_id, document IS NOT NULL AS valid,
       CASE WHEN valid THEN coalesce(nullif(document ->> 'insightful_response', ''),
                                     'I couldn''t find any spots matching that description.') END AS message,
       CASE WHEN valid THEN coalesce(json_array_length(document, '$.spots'), 0) END::INT AS spot_count,
       lat AS center_lat, lng AS center_lng
FROM reply_documents LEFT JOIN (SELECT reply_id, lat, lng FROM markers WHERE position = 1) USING (reply_id)
