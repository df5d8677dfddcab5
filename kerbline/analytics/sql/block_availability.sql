SELECT coalesce(nullif(blockface, ''), 'Unknown Location') AS address,
       count(*) FILTER (occupancystate = 'VACANT') AS vacant, count(*) FILTER (occupancystate = 'OCCUPIED') AS occupied,
       count(*) - vacant - occupied AS other, vacant / nullif(vacant + occupied, 0) AS vacancy_share,
       max(event_timestamp) AS newest_event
FROM space_states LEFT JOIN inventory USING (spaceid)
GROUP BY address
