SELECT seq, event_time FROM edit_log
WHERE event_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 30 MINUTE
