SELECT 'minute_stats' AS table_name, window_start AS key_time, NULL::VARCHAR AS title, NULL::VARCHAR AS wiki, count(*) AS stored_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM minute_stats) d WHERE d.window_start IS NOT DISTINCT FROM t.window_start) AS versions
FROM minute_stats t GROUP BY window_start HAVING count(*) > 1
UNION ALL
SELECT 'article_counts' AS table_name, window_start AS key_time, title, wiki, count(*) AS stored_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM article_counts) d WHERE d.window_start IS NOT DISTINCT FROM t.window_start AND d.title IS NOT DISTINCT FROM t.title AND d.wiki IS NOT DISTINCT FROM t.wiki) AS versions
FROM article_counts t GROUP BY window_start, title, wiki HAVING count(*) > 1
UNION ALL
SELECT 'spike_alerts' AS table_name, detected_at AS key_time, title, wiki, count(*) AS stored_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM spike_alerts) d WHERE d.detected_at IS NOT DISTINCT FROM t.detected_at AND d.title IS NOT DISTINCT FROM t.title AND d.wiki IS NOT DISTINCT FROM t.wiki) AS versions
FROM spike_alerts t GROUP BY detected_at, title, wiki HAVING count(*) > 1
