SELECT blockface, hour_start, observed / 1e6 AS observed_seconds, occupied / 1e6 AS occupied_seconds,
       occupied / observed AS occupancy_rate
FROM block_hours
