SELECT user_name, count(*)::BIGINT AS edits, count_if(is_bot)::BIGINT AS bot_edits,
       count(DISTINCT wiki)::BIGINT AS wikis
FROM edit_log
WHERE event_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 1440 MINUTE
  AND user_name IS NOT NULL AND user_name <> ''
GROUP BY user_name
ORDER BY edits DESC, user_name
LIMIT 20
