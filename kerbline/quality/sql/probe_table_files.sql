SELECT unnest(['spaceid', 'occupancystate', 'event_timestamp', 'blockface', 'latitude', 'longitude']) AS column_name,
       unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['string', 'string', 'timestamp', 'string', 'double', 'double']) AS data_type,
       total_rows, total_rows - unnest(filled) AS null_rows
FROM (SELECT count(*) AS total_rows,
             [count(spaceid), count(occupancystate), count(event_timestamp),
              count(blockface), count(latitude), count(longitude)] AS filled
      FROM enriched)
