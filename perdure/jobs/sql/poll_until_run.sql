SELECT watch_id, status, attempt::INT AS attempts, progress, ts AS last_check_at, error_type FROM last_checks
