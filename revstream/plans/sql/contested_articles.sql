WITH kept AS (
SELECT seq, event_time, ingested_at, title, wiki, language, user_name, is_bot, is_new_page,
       delta_bytes, comment, server_url, namespace
FROM edit_log
QUALIFY row_number() OVER (
  PARTITION BY event_time, title, wiki, language, user_name, is_bot, is_new_page, delta_bytes,
               comment, server_url, namespace
  ORDER BY seq) = 1),
ordered AS (
  SELECT *, lag(delta_bytes) OVER history AS undone_bytes, lag(user_name) OVER history AS undone_name
  FROM kept WINDOW history AS (PARTITION BY title, wiki ORDER BY event_time, seq)),
judged AS (
  SELECT *, coalesce(delta_bytes <> 0 AND delta_bytes = -undone_bytes AND user_name <> '' AND undone_name <> ''
                     AND user_name <> undone_name, false) AS reversal
  FROM ordered)
SELECT title, wiki, count(*)::BIGINT AS edits, count_if(reversal)::BIGINT AS reversals,
       count(DISTINCT user_name) FILTER (reversal)::BIGINT AS reversing_editors,
       max(event_time) FILTER (reversal) AS last_reversal_at
FROM judged GROUP BY title, wiki HAVING count_if(reversal) > 0
