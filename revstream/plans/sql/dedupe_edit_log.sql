SELECT seq, event_time, ingested_at, title, wiki, language, user_name, is_bot, is_new_page,
       delta_bytes, comment, server_url, namespace
FROM edit_log
QUALIFY row_number() OVER (
  PARTITION BY event_time, title, wiki, language, user_name, is_bot, is_new_page, delta_bytes,
               comment, server_url, namespace
  ORDER BY seq) = 1
