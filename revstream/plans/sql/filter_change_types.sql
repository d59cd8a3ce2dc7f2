WITH d AS (SELECT capture_id, regexp_replace(data, '^data: *', '') AS payload FROM change_feed),
o AS (SELECT capture_id, payload::JSON AS j FROM d
      WHERE CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END)
SELECT capture_id, j ->> '$.type' AS type FROM o WHERE j ->> '$.type' IN ('edit', 'new')
