WITH kept AS (
SELECT seq, event_time, ingested_at, title, wiki, language, user_name, is_bot, is_new_page,
       delta_bytes, comment, server_url, namespace
FROM edit_log
QUALIFY row_number() OVER (
  PARTITION BY event_time, title, wiki, language, user_name, is_bot, is_new_page, delta_bytes,
               comment, server_url, namespace
  ORDER BY seq) = 1),
created AS (
  SELECT title, wiki, event_time AS created_at, seq AS created_seq, user_name AS creator, delta_bytes AS created_bytes
  FROM kept WHERE is_new_page
  QUALIFY row_number() OVER (PARTITION BY title, wiki ORDER BY event_time, seq) = 1)
SELECT c.title, c.wiki, c.created_at, c.creator, count(k.seq)::BIGINT AS later_edits,
       count(DISTINCT k.user_name) FILTER (k.user_name <> '' AND k.user_name IS DISTINCT FROM c.creator)::BIGINT AS later_editors,
       (coalesce(any_value(c.created_bytes), 0) + coalesce(sum(k.delta_bytes), 0))::BIGINT AS net_bytes
FROM created c LEFT JOIN kept k
  ON k.title = c.title AND k.wiki = c.wiki AND (k.event_time, k.seq) > (c.created_at, c.created_seq)
 AND k.event_time <= c.created_at + INTERVAL 24 HOUR
GROUP BY c.title, c.wiki, c.created_at, c.creator
