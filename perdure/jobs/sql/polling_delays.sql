SELECT reading_id, watch_id, attempt, attempt >= 60 AS exceeded,
       if(exceeded, NULL, coalesce([5, 8, 11, 17, 25, 38, 57, 85, 128, 192, 288][attempt], 300))::BIGINT
            AS wait_seconds,
       ts + to_seconds(wait_seconds) AS next_check_at,
       coalesce([1000, 2000, 4000, 8000][attempt], 10000)::BIGINT AS poll_millis,
       if(next_ts > next_check_at, 0, (epoch_us(next_check_at) - epoch_us(next_ts)) // 1000) AS until_due_millis
FROM (SELECT *, lead(ts) OVER (PARTITION BY watch_id ORDER BY attempt) AS next_ts FROM checks)
