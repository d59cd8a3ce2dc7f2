SELECT coalesce(sum(bot_edits), 0)::BIGINT AS bot,
       coalesce(sum(human_edits), 0)::BIGINT AS human,
       coalesce(sum(new_pages), 0)::BIGINT AS new_pages,
       coalesce(sum(total_edits), 0)::BIGINT AS total
FROM minute_stats
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 30 MINUTE
