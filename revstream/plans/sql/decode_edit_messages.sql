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
