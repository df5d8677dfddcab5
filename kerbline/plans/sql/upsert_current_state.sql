SELECT *
FROM merged_history
WHERE spaceid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY spaceid ORDER BY event_timestamp DESC NULLS LAST) = 1
