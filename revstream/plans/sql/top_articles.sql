SELECT title, wiki, sum(edit_count)::BIGINT AS total_edits, bool_or(is_spike) AS is_spike
FROM article_counts
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 15 MINUTE
GROUP BY title, wiki
ORDER BY total_edits DESC, title, wiki
LIMIT 20
