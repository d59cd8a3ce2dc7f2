WITH c AS (SELECT epoch_us(event_time) // 60000000 AS m, count(*)::BIGINT AS n FROM edit_log GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(m) FROM c), (SELECT max(m) FROM c) + 1)) AS m),
f AS (SELECT g.m, coalesce(c.n, 0)::BIGINT AS edits FROM g LEFT JOIN c ON g.m = c.m)
SELECT to_timestamp(m * 60) AS window_start, edits,
       sum(edits) OVER (ORDER BY m ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)::DOUBLE / 15.0 AS trailing_avg
FROM f
