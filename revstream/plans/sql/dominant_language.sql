WITH c AS (
  SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start, language, count(*)::BIGINT AS n
  FROM edit_log GROUP BY 1, 2)
SELECT window_start, language AS top_language, n AS language_edits
FROM c
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, language) = 1
