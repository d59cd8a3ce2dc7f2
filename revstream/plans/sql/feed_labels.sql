SELECT seq,
       strftime(event_time AT TIME ZONE 'UTC', '%H:%M:%S') AS time_label,
       CASE WHEN is_bot THEN 'bot' ELSE 'human' END AS actor_label,
       CASE WHEN delta_bytes > 0 THEN '+' || delta_bytes::VARCHAR || 'B'
            WHEN delta_bytes < 0 THEN delta_bytes::VARCHAR || 'B' END AS delta_label,
       CASE WHEN is_new_page THEN 'NEW' END AS new_label
FROM edit_log
ORDER BY event_time DESC, seq DESC
LIMIT 30
