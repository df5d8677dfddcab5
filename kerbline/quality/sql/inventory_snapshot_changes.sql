WITH compared AS (
    SELECT coalesce(a.spaceid, b.spaceid) AS spaceid, a.spaceid IS NULL AS added, b.spaceid IS NULL AS removed,
           a.blockface AS old_blockface, b.blockface AS new_blockface,
           a.blockface IS DISTINCT FROM b.blockface AS relabelled,
           a.latitude IS DISTINCT FROM b.latitude OR a.longitude IS DISTINCT FROM b.longitude AS moved,
           CASE WHEN abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
                 AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
                THEN 2 * 6371008.8 * asin(least(1, sqrt(
                    sin(radians(b.latitude - a.latitude) / 2) ^ 2
                    + cos(radians(a.latitude)) * cos(radians(b.latitude))
                      * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) END AS moved_meters
    FROM (SELECT * FROM inventories WHERE snapshot = 'prior' AND spaceid IS NOT NULL) AS a
    FULL JOIN inventory AS b ON a.spaceid = b.spaceid)
SELECT spaceid,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' WHEN NOT moved THEN 'relabelled'
            WHEN NOT relabelled THEN 'moved' ELSE 'both' END AS change,
       old_blockface, new_blockface, moved_meters,
       (SELECT count(*) FROM history WHERE history.spaceid = compared.spaceid) AS events_affected
FROM compared
WHERE added OR removed OR relabelled OR moved
