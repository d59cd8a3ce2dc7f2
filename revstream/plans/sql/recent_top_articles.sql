WITH c AS (
  SELECT epoch_us(event_time) // 10000000 AS b, title, wiki, min(event_time) AS window_start,
         count(*)::BIGINT AS edit_count
  FROM edit_log GROUP BY 1, 2, 3)
SELECT title, wiki, sum(edit_count)::BIGINT AS total_edits, bool_or(edit_count > 10) AS is_spike
FROM c
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 15 MINUTE
GROUP BY title, wiki
ORDER BY total_edits DESC, title, wiki
LIMIT 20
