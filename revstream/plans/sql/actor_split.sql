WITH t AS (
  SELECT coalesce(sum(bot_edits), 0)::BIGINT AS bot, coalesce(sum(human_edits), 0)::BIGINT AS human
  FROM minute_stats
  WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 30 MINUTE)
SELECT 'Human' AS name, human AS value FROM t
UNION ALL
SELECT 'Bot' AS name, bot AS value FROM t
