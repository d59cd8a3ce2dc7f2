SELECT to_timestamp(epoch_us(event_time) // 10000000 * 10 + 10) AS detected_at, title, wiki,
       count(*)::BIGINT AS edits_in_window, NULL::DOUBLE AS baseline_avg, NULL::DOUBLE AS spike_ratio,
       true AS is_active
FROM edit_log
GROUP BY 1, 2, 3
HAVING count(*) > 10
