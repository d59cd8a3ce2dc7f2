SELECT detected_at, title, wiki, edits_in_window, spike_ratio, is_active
FROM spike_alerts WHERE is_active
ORDER BY detected_at DESC, title, wiki, edits_in_window DESC
LIMIT 10
