WITH a AS (SELECT title, wiki, detected_at, edits_in_window FROM spike_alerts WHERE is_active),
s AS (
  SELECT *, CASE WHEN lag(detected_at) OVER w IS NULL
                   OR detected_at - lag(detected_at) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
  FROM a WINDOW w AS (PARTITION BY title, wiki ORDER BY detected_at)),
e AS (
  SELECT *, sum(st) OVER (PARTITION BY title, wiki ORDER BY detected_at ROWS UNBOUNDED PRECEDING) AS ep FROM s)
SELECT title, wiki, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*)::BIGINT AS alerts,
       max(edits_in_window)::BIGINT AS peak_edits
FROM e GROUP BY title, wiki, ep
