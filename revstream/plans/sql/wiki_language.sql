SELECT wiki, CASE WHEN replace(wiki, 'wiki', '') = '' THEN 'en' ELSE replace(wiki, 'wiki', '') END AS language
FROM (SELECT wiki FROM edit_log UNION SELECT wiki FROM wiki_sites)
