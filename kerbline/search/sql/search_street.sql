SELECT row_number() OVER (ORDER BY spaceid, event_timestamp)::INT AS rank, spaceid, blockface AS address,
       latitude AS lat, longitude AS lng, occupancystate AS status
FROM enriched
WHERE occupancystate = 'VACANT' AND upper(blockface) LIKE '%MAIN%'
QUALIFY rank <= 5
