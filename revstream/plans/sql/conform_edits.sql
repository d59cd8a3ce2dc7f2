WITH dm AS (
WITH t AS (SELECT "partition", "offset", decode(value) AS v FROM edit_messages),
o AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(v) THEN CASE WHEN json_type(v::JSON) = 'OBJECT' THEN v::JSON END END AS j
  FROM t)
SELECT "partition", "offset",
       j ->> '$.event_time' AS event_time, j ->> '$.title' AS title, j ->> '$.wiki' AS wiki,
       j ->> '$.language' AS language, j ->> '$.user_name' AS user_name,
       CASE WHEN json_type(j, '$.is_bot') = 'BOOLEAN' THEN (j ->> '$.is_bot')::BOOLEAN END AS is_bot,
       CASE WHEN json_type(j, '$.is_new_page') = 'BOOLEAN' THEN (j ->> '$.is_new_page')::BOOLEAN END AS is_new_page,
       CASE WHEN json_type(j, '$.delta_bytes') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.delta_bytes' AS INTEGER) END AS delta_bytes,
       j ->> '$.comment' AS comment, j ->> '$.server_url' AS server_url,
       CASE WHEN json_type(j, '$.namespace') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.namespace' AS INTEGER) END AS namespace
FROM o
),
p AS (
  SELECT "partition", "offset", CASE WHEN regexp_full_match(event_time, '[0-9]+')
            THEN to_timestamp(event_time::BIGINT)
            WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN event_time
                               ELSE event_time || 'Z' END AS TIMESTAMPTZ) END AS event_time,
         title, wiki, language, user_name, is_bot, is_new_page, delta_bytes, comment, server_url, namespace
  FROM dm),
r AS (
  SELECT *, CASE WHEN event_time IS NULL THEN 'event_time' WHEN title IS NULL THEN 'title'
                 WHEN wiki IS NULL THEN 'wiki' WHEN language IS NULL THEN 'language' END AS reason
  FROM p)
SELECT "partition", "offset", reason IS NULL AS accepted, reason, event_time, title, wiki, language,
       user_name, coalesce(is_bot, false) AS is_bot, coalesce(is_new_page, false) AS is_new_page,
       delta_bytes, comment, server_url, coalesce(namespace, 0)::INTEGER AS namespace
FROM r
