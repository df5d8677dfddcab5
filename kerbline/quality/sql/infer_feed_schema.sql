SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT poll_id) AS polls, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       field IN ('spaceid', 'occupancystate', 'eventtime') AS declared
FROM (SELECT *, json_type(object, '/' || field) AS kind
      FROM (SELECT poll_id, polled_at, object, unnest(json_keys(object)) AS field FROM polled_objects))
GROUP BY ALL
