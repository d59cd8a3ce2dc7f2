SELECT s.family, s.polled, count(*)::BIGINT AS edits, count_if(e.is_bot)::BIGINT AS bot_edits,
       count_if(e.is_new_page)::BIGINT AS new_pages,
       coalesce(sum(CASE WHEN e.delta_bytes > 0 THEN e.delta_bytes END), 0)::BIGINT AS bytes_added
FROM edit_log e LEFT JOIN wiki_sites s ON e.wiki = s.wiki
GROUP BY 1, 2
