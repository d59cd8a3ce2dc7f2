SELECT seq,
       CASE WHEN epoch_us(event_time) % 1000000 = 0
            THEN strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00'
            ELSE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END
         AS event_time_iso
FROM edit_log
