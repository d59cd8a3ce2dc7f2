WITH s AS (
  SELECT window_start, sum(total_edits)::BIGINT AS t, sum(bot_edits)::BIGINT AS b,
         sum(human_edits)::BIGINT AS h
  FROM minute_stats GROUP BY 1),
r AS (
  SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start, count(*)::BIGINT AS t,
         count_if(is_bot)::BIGINT AS b, count_if(NOT is_bot)::BIGINT AS h
  FROM edit_log GROUP BY 1),
j AS (
  SELECT coalesce(s.window_start, r.window_start) AS window_start,
         coalesce(s.t, 0)::BIGINT AS stored_total, coalesce(r.t, 0)::BIGINT AS recount_total,
         coalesce(s.b, 0)::BIGINT AS stored_bot, coalesce(r.b, 0)::BIGINT AS recount_bot,
         coalesce(s.h, 0)::BIGINT AS stored_human, coalesce(r.h, 0)::BIGINT AS recount_human
  FROM s FULL OUTER JOIN r ON s.window_start = r.window_start)
SELECT * FROM j
WHERE stored_total <> recount_total OR stored_bot <> recount_bot OR stored_human <> recount_human
