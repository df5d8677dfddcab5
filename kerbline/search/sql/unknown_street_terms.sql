SELECT *
FROM (SELECT upper(street_name) AS term, count(*) AS requests FROM street_requests WHERE street_name <> '' GROUP BY term)
WHERE NOT EXISTS (FROM inventory WHERE upper(blockface) LIKE '%' || term || '%')
