SELECT ['street_day', 'street', 'day', 'total'][grouping(street, day) + 1] AS level, street, day,
       count(DISTINCT blockface) AS blockfaces, sum(observed) / 3.6e9 AS observed_hours,
       sum(occupied) / sum(observed) AS occupancy_rate
FROM (SELECT *, hour_start::DATE AS day,
             regexp_replace(trim(regexp_replace(upper(blockface), '[ \t\r\n]+', ' ', 'g'), ' '), '^[0-9]+ ', '')
                 AS street
      FROM block_hours)
GROUP BY CUBE (street, day)
HAVING count(*) > 0
