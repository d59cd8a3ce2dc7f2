SELECT language, count(*)::BIGINT AS edit_count
FROM edit_log
WHERE event_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 30 MINUTE
GROUP BY language
ORDER BY edit_count DESC, language
LIMIT 15
