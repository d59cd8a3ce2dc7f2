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
)
SELECT response_id, position, language, title, timestamp FROM x
QUALIFY row_number() OVER (PARTITION BY language, title, timestamp ORDER BY polled_at, response_id, position) = 1
