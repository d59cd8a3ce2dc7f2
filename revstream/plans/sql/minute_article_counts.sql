SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start, title, wiki,
       count(*)::BIGINT AS edit_count, count(*) >= 5 AS is_spike
FROM edit_log
GROUP BY 1, 2, 3
