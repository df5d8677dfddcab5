SELECT blockface, count(*) AS spaces, count(*) FILTER (spaceid IN (SELECT spaceid FROM located)) AS located_spaces,
       count(last_landed) AS reporting_spaces,
       count(*) FILTER (last_landed > (SELECT max(landed_at) FROM reports) - INTERVAL 24 HOUR) AS recent_spaces
FROM inventory LEFT JOIN (SELECT spaceid, max(landed_at) AS last_landed FROM reports GROUP BY spaceid) USING (spaceid)
GROUP BY blockface
