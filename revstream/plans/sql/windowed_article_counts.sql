SELECT to_timestamp(epoch_us(event_time) // 300000000 * 300) AS window_start, 5::INTEGER AS window_minutes,
       title, wiki, count(*)::BIGINT AS edit_count
FROM edit_log
GROUP BY 1, 3, 4
