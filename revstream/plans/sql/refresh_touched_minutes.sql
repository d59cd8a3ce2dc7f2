WITH touched AS (
  SELECT DISTINCT epoch_us(event_time) // 60000000 AS m FROM edit_log
  WHERE ingested_at >= TIMESTAMPTZ '2025-03-09 23:00:00+00')
SELECT to_timestamp(e.m * 60) AS window_start,
       count(*)::BIGINT AS total_edits,
       count_if(is_bot)::BIGINT AS bot_edits,
       count_if(NOT is_bot)::BIGINT AS human_edits,
       count_if(is_new_page)::BIGINT AS new_pages,
       count(DISTINCT user_name)::BIGINT AS unique_editors,
       arg_min(language, seq) AS top_language
FROM (SELECT *, epoch_us(event_time) // 60000000 AS m FROM edit_log) e
JOIN touched t ON e.m = t.m
GROUP BY e.m
