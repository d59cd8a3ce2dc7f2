WITH e AS (
  SELECT user_name, event_time, is_bot, wiki, delta_bytes,
         CASE WHEN lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time)
                   >  INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM edit_log WHERE user_name IS NOT NULL AND user_name <> ''),
s AS (
  SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS edits,
       count_if(is_bot)::BIGINT AS bot_edits, count(DISTINCT wiki)::BIGINT AS wikis,
       coalesce(sum(delta_bytes), 0)::BIGINT AS net_bytes
FROM s GROUP BY user_name, sid
