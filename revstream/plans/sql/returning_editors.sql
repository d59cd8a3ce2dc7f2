WITH days AS (
  SELECT DISTINCT wiki, user_name, CAST(event_time AS DATE) AS edit_date
  FROM edit_log WHERE is_bot = false AND user_name <> '')
SELECT d.wiki, d.edit_date, count(*) AS active_editors,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM days e WHERE e.wiki IS NOT DISTINCT FROM d.wiki
    AND e.user_name = d.user_name AND e.edit_date < d.edit_date)) AS new_editors,
  count(*) FILTER (EXISTS (SELECT 1 FROM days e WHERE e.wiki IS NOT DISTINCT FROM d.wiki
    AND e.user_name = d.user_name AND e.edit_date = d.edit_date - 1)) AS returning_editors
FROM days d GROUP BY d.wiki, d.edit_date
