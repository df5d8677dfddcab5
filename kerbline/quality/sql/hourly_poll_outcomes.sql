SELECT date_trunc('hour', make_timestamp(epoch_us(feed_polls.polled_at))) AS hour_start, count(objects) AS sound,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed, count(*) - sound - failed AS malformed
FROM feed_polls LEFT JOIN sound_polls USING (poll_id)
GROUP BY hour_start
