WITH kept AS (
SELECT seq, event_time, ingested_at, title, wiki, language, user_name, is_bot, is_new_page,
       delta_bytes, comment, server_url, namespace
FROM edit_log
QUALIFY row_number() OVER (
  PARTITION BY event_time, title, wiki, language, user_name, is_bot, is_new_page, delta_bytes,
               comment, server_url, namespace
  ORDER BY seq) = 1)
SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start,
       count(*)::BIGINT AS total_edits,
       count_if(is_bot)::BIGINT AS bot_edits,
       count_if(NOT is_bot)::BIGINT AS human_edits,
       count_if(is_new_page)::BIGINT AS new_pages,
       count(DISTINCT user_name)::BIGINT AS unique_editors,
       arg_min(language, seq) AS top_language
FROM kept
GROUP BY 1
