WITH x AS (
WITH r AS (
  SELECT response_id, language, polled_at, body::JSON -> '$.query.recentchanges' AS arr
  FROM poll_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END),
a AS (SELECT * FROM r WHERE json_type(arr) = 'ARRAY'),
e AS (
  SELECT response_id, language, polled_at, p.i::INTEGER AS position, arr -> ('$[' || p.i || ']') AS c
  FROM a, LATERAL (SELECT unnest(range(json_array_length(arr)::BIGINT)) AS i) p)
SELECT response_id, position, language, polled_at,
       c ->> '$.type' AS type, c ->> '$.title' AS title, c ->> '$.user' AS user,
       CASE WHEN json_type(c, '$.flags') = 'VARCHAR' THEN c ->> '$.flags'
            WHEN json_type(c, '$.flags') = 'NULL' THEN NULL
            ELSE json(c -> '$.flags')::VARCHAR END AS flags,
       TRY_CAST(c ->> '$.oldlen' AS INTEGER) AS oldlen, TRY_CAST(c ->> '$.newlen' AS INTEGER) AS newlen,
       c ->> '$.comment' AS comment, c ->> '$.timestamp' AS timestamp
FROM e
),
k AS (
  SELECT * FROM x
  QUALIFY row_number() OVER (PARTITION BY language, title, timestamp ORDER BY polled_at, response_id, position) = 1),
n AS (
  SELECT response_id, position, polled_at AS event_time, coalesce(title, '') AS title,
         language || 'wiki' AS wiki, language, coalesce(user, '') AS user_name,
         coalesce(contains(flags, 'bot'), false) AS is_bot, coalesce(type = 'new', false) AS is_new_page,
         (coalesce(newlen, 0) - coalesce(oldlen, 0))::INTEGER AS delta_bytes,
         substr(coalesce(comment, ''), 1, 500) AS comment
  FROM k),
pac AS (
  SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start, 1::INTEGER AS window_minutes,
         title, wiki, count(*)::BIGINT AS edit_count, count(*) >= 5 AS is_spike
  FROM n GROUP BY 1, 3, 4)
SELECT c.window_start, c.window_minutes, c.title, c.wiki, c.edit_count, c.is_spike
FROM article_counts c
WHERE NOT EXISTS (SELECT 1 FROM pac d WHERE d.window_start = c.window_start AND d.title = c.title AND d.wiki = c.wiki)
UNION ALL
SELECT window_start, window_minutes, title, wiki, edit_count, is_spike FROM pac
