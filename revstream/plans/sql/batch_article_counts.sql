SELECT to_timestamp(epoch_us(event_time) // 10000000 * 10) AS bucket_start, title, wiki,
       min(event_time) AS window_start, 5::INTEGER AS window_minutes,
       count(*)::BIGINT AS edit_count, count(*) > 10 AS is_spike
FROM edit_log
GROUP BY 1, 2, 3
