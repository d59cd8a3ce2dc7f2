SELECT window_start, total_edits, bot_edits, human_edits, new_pages, unique_editors
FROM minute_stats
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 30 MINUTE
ORDER BY window_start
