SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, wiki,
       count(*)::BIGINT AS edits, count_if(is_bot)::BIGINT AS bot_edits,
       count_if(is_new_page)::BIGINT AS new_pages, count(DISTINCT user_name)::BIGINT AS editors,
       coalesce(sum(delta_bytes), 0)::BIGINT AS net_bytes
FROM edit_log
GROUP BY 1, 2
