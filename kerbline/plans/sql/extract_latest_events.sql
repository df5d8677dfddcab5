SELECT row_number() OVER (ORDER BY event_timestamp DESC NULLS LAST, spaceid, occupancystate, eventtime)::INT AS rank,
       spaceid, occupancystate, eventtime
FROM reports
QUALIFY rank <= 1000
