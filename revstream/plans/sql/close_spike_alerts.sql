WITH steps AS (
SELECT DISTINCT title, wiki, detected_at
FROM spike_alerts
WHERE detected_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'),
pauses AS (
SELECT title, wiki, detected_at,
       coalesce(lead(detected_at) OVER (PARTITION BY title, wiki ORDER BY detected_at),
                TIMESTAMPTZ '2025-03-10 00:00:00+00') - detected_at > INTERVAL 10 MINUTE AS ends
FROM steps),
ended AS (
SELECT title, wiki, max(detected_at) AS closed_until
FROM pauses
WHERE ends
GROUP BY ALL)
SELECT a.detected_at, a.title, a.wiki, a.edits_in_window, a.baseline_avg, a.spike_ratio,
       a.is_active AND NOT coalesce(a.detected_at <= e.closed_until, false) AS is_active
FROM spike_alerts a
LEFT JOIN ended e USING (title, wiki)
