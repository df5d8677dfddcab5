SELECT spaceid, count(*) AS register_rows, count(DISTINCT [blockface]) AS labels,
       count(DISTINCT [latitude, longitude]) AS points, min(blockface) AS kept_blockface
FROM registers
WHERE snapshot = 'newest' AND spaceid IS NOT NULL
GROUP BY spaceid
HAVING labels > 1 OR points > 1
