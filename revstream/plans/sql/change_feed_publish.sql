WITH d AS (SELECT capture_id, regexp_replace(data, '^data: *', '') AS payload FROM change_feed),
o AS (SELECT capture_id, payload::JSON AS j FROM d
      WHERE CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END),
k AS (
  SELECT capture_id, j FROM o
  WHERE j ->> '$.type' IN ('edit', 'new')
    AND json_type(j, '$.namespace') IN ('UBIGINT', 'BIGINT') AND (j ->> '$.namespace')::BIGINT = 0
    AND NOT (json_exists(j, '$.wiki') AND json_type(j, '$.wiki') = 'NULL')
    AND NOT (json_exists(j, '$.meta') AND json_type(j, '$.meta') <> 'OBJECT')
    AND NOT (json_exists(j, '$.length') AND json_type(j, '$.length') <> 'OBJECT')),
f AS (
  SELECT capture_id, j,
         CASE WHEN json_exists(j, '$.wiki') THEN j ->> '$.wiki' ELSE '' END AS wiki
  FROM k)
SELECT capture_id,
       coalesce(nullif(j ->> '$.meta.dt', ''), j ->> '$.timestamp', '') AS event_time,
       CASE WHEN json_exists(j, '$.title') THEN j ->> '$.title' ELSE '' END AS title,
       wiki,
       CASE WHEN replace(wiki, 'wiki', '') = '' THEN 'en' ELSE replace(wiki, 'wiki', '') END AS language,
       CASE WHEN json_exists(j, '$.user') THEN j ->> '$.user' ELSE '' END AS user_name,
       coalesce(CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN (j ->> '$.bot')::BOOLEAN END, false) AS is_bot,
       coalesce(j ->> '$.type' = 'new', false) AS is_new_page,
       (coalesce(TRY_CAST(j ->> '$.length.new' AS INTEGER), 0)
        - coalesce(TRY_CAST(j ->> '$.length.old' AS INTEGER), 0))::INTEGER AS delta_bytes,
       substr(coalesce(j ->> '$.comment', ''), 1, 200) AS comment,
       CASE WHEN json_exists(j, '$.server_url') THEN j ->> '$.server_url' ELSE '' END AS server_url,
       0::INTEGER AS namespace
FROM f
