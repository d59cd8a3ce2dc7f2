WITH c AS (
  SELECT epoch_us(event_time) // 60000000 AS m, title, wiki, count(*)::BIGINT AS edit_count
  FROM edit_log GROUP BY 1, 2, 3),
b AS (
  SELECT m, title, wiki, edit_count,
         coalesce(sum(edit_count) OVER (PARTITION BY title, wiki ORDER BY m
                                        RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::DOUBLE / 30.0 AS baseline_avg
  FROM c)
SELECT to_timestamp(m * 60) AS window_start, title, wiki, edit_count, baseline_avg,
       CASE WHEN baseline_avg = 0 THEN NULL ELSE edit_count::DOUBLE / baseline_avg END AS spike_ratio
FROM b
