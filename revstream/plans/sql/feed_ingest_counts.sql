WITH d AS (
  SELECT capture_id, received_at, regexp_replace(data, '^data: *', '') AS payload FROM change_feed),
o AS (
  SELECT capture_id, received_at,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END AS decoded,
         CASE WHEN json_valid(payload) THEN payload::JSON END AS j
  FROM d),
p AS (
  SELECT capture_id, received_at, decoded,
         coalesce(decoded
           AND j ->> '$.type' IN ('edit', 'new')
           AND json_type(j, '$.namespace') IN ('UBIGINT', 'BIGINT') AND (j ->> '$.namespace')::BIGINT = 0
           AND NOT (json_exists(j, '$.wiki') AND json_type(j, '$.wiki') = 'NULL')
           AND NOT (json_exists(j, '$.meta') AND json_type(j, '$.meta') <> 'OBJECT')
           AND NOT (json_exists(j, '$.length') AND json_type(j, '$.length') <> 'OBJECT'), false) AS published
  FROM o),
m AS (
  SELECT to_timestamp(epoch_us(received_at) // 60000000 * 60) AS minute, count(*)::BIGINT AS lines,
         count_if(decoded)::BIGINT AS decoded, count_if(published)::BIGINT AS published
  FROM p GROUP BY 1)
SELECT minute, lines, decoded, published,
       sum(published) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running_published
FROM m
