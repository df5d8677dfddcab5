WITH
events AS (
    SELECT spaceid, event_timestamp, landed_at, coalesce(occupancystate = 'VACANT', false) AS vacant
    FROM reports
    WHERE spaceid IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY spaceid, event_timestamp ORDER BY landed_at, occupancystate) = 1),
landings AS (
    SELECT DISTINCT spaceid, landed_at,
           arg_max(vacant, event_timestamp) OVER (PARTITION BY spaceid ORDER BY landed_at) AS offered
    FROM events),
moments AS (
    SELECT spaceid, moment, greatest(epoch_us(least(lead(moment) OVER (PARTITION BY spaceid ORDER BY moment), until))
                                     - epoch_us(greatest(moment, since)), 0) AS micros
    FROM (SELECT spaceid, event_timestamp AS moment FROM events UNION SELECT spaceid, landed_at FROM events),
         (SELECT min(landed_at) AS since, max(landed_at) AS until FROM reports)),
judged AS (
    SELECT moments.spaceid, micros, coalesce(vacant, false)::INT AS vacant, coalesce(offered, false)::INT AS offered
    FROM moments
    ASOF LEFT JOIN events ON events.spaceid = moments.spaceid AND moment >= event_timestamp
    ASOF LEFT JOIN landings ON landings.spaceid = moments.spaceid AND moment >= landings.landed_at)
SELECT coalesce(nullif(blockface, ''), 'Unknown Location') AS address, sum(micros * offered) / 1e6 AS offered_seconds,
       sum(micros * offered * (1 - vacant)) / 1e6 AS wrong_seconds,
       sum(micros * vacant * (1 - offered)) / 1e6 AS hidden_seconds,
       wrong_seconds / nullif(offered_seconds, 0) AS wrong_share
FROM judged LEFT JOIN inventory USING (spaceid)
GROUP BY address
