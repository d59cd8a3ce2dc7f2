WITH t AS (
  SELECT coalesce(sum(bot_edits), 0)::BIGINT AS bot, coalesce(sum(total_edits), 0)::BIGINT AS total
  FROM minute_stats
  WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 30 MINUTE)
SELECT bot, total,
       CASE WHEN total = 0 THEN 0 ELSE floor(bot::DOUBLE / total::DOUBLE * 100.0 + 0.5)::INTEGER END AS bot_percent
FROM t
