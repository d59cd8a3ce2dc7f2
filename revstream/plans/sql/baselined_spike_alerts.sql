WITH c AS (
  SELECT epoch_us(event_time) // 10000000 * 10 AS s, title, wiki, count(*)::BIGINT AS n
  FROM edit_log GROUP BY 1, 2, 3),
b AS (
  SELECT s, title, wiki, n,
         coalesce(sum(n) OVER (PARTITION BY title, wiki ORDER BY s
                               RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING), 0)::DOUBLE / 30.0 AS baseline_avg
  FROM c)
SELECT to_timestamp(s + 10) AS detected_at, title, wiki, n AS edits_in_window, baseline_avg,
       CASE WHEN baseline_avg = 0 THEN NULL ELSE n::DOUBLE / baseline_avg END AS spike_ratio,
       true AS is_active
FROM b WHERE n > 10
