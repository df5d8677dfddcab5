WITH
unplaced AS (
    SELECT spaceid, count(*) AS events,
           coalesce((SELECT listed.spaceid FROM inventory AS listed WHERE listed.spaceid = history.spaceid),
                    (SELECT min(listed.spaceid) FROM inventory AS listed
                     WHERE upper(regexp_replace(listed.spaceid, '[^A-Za-z0-9]', '', 'g'))
                           = nullif(upper(regexp_replace(history.spaceid, '[^A-Za-z0-9]', '', 'g')), '')),
                    spaceid) AS meter_id
    FROM history ANTI JOIN located USING (spaceid)
    WHERE spaceid IS NOT NULL
    GROUP BY spaceid),
positions AS (
    SELECT *
    FROM (SELECT spaceid AS meter_id, 1 AS turn, 'inventory' AS source, latitude, longitude FROM inventory
          UNION ALL SELECT spaceid, 2, 'swapped', longitude, latitude FROM inventory
          UNION ALL SELECT spaceid, 3, 'prior', latitude, longitude FROM inventories WHERE snapshot = 'prior'
          UNION ALL SELECT spaceid, 4, 'block', lat, lon FROM inventory JOIN centres USING (blockface))
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY turn) = 1)
SELECT spaceid, meter_id, coalesce(source, 'none') AS source, latitude, longitude, events
FROM unplaced LEFT JOIN positions USING (meter_id)
