WITH l AS (
  SELECT wiki, (epoch_us(ingested_at) - epoch_us(event_time))::DOUBLE / 1000000.0 AS lag FROM edit_log)
SELECT wiki, count(*)::BIGINT AS edits, count_if(lag > 300.0)::BIGINT AS late_edits,
       count_if(lag > 300.0)::DOUBLE / count(*)::DOUBLE AS late_share, max(lag) AS max_lag_seconds
FROM l GROUP BY wiki
