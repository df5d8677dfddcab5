SELECT strftime(polled_at, '%Y%m%d_%H%M%S') AS batch, spaceid, occupancystate, eventtime
FROM polled_objects
