SELECT watch_id, status, attempt::INT AS attempts, progress,
       if(status = 'PENDING', ts + to_seconds(floor(least(5 * pow(1.5, attempt - 1), 300) + 0.5)), NULL)
            AS next_check_at
FROM last_checks
