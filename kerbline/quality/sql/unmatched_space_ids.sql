SELECT spaceid, count(DISTINCT [event_timestamp]) AS events, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       (SELECT min(listed.spaceid) FROM inventory AS listed
        WHERE upper(regexp_replace(listed.spaceid, '[^A-Za-z0-9]', '', 'g'))
              = nullif(upper(regexp_replace(reports.spaceid, '[^A-Za-z0-9]', '', 'g')), '')) AS likely_spaceid
FROM reports ANTI JOIN inventory USING (spaceid)
WHERE spaceid IS NOT NULL
GROUP BY spaceid
