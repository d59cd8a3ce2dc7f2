SELECT seq, event_time, title, wiki, language, user_name, is_bot, is_new_page, delta_bytes, comment
FROM edit_log ORDER BY event_time DESC, seq DESC LIMIT 50
