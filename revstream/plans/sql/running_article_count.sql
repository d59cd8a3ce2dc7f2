SELECT seq,
       row_number() OVER (PARTITION BY title, wiki, epoch_us(event_time) // 60000000 ORDER BY seq)::BIGINT
         AS running_count
FROM edit_log
