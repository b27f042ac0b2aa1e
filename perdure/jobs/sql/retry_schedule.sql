WITH ahead AS (
    SELECT *, if(attempt = spent + 1, 0, [0, 5, 10, 20, 40, 60][attempt])::BIGINT AS backoff_seconds
    FROM (SELECT *, unnest(range(spent + 1, 7)) AS attempt FROM operations)
    WHERE op_type = 'STEP' AND sub_type = 'Step' AND op_action IN ('START', 'READY', 'RETRY')
)
SELECT execution_id, op_id, attempt::INT AS attempt, backoff_seconds,
       (sum(backoff_seconds) OVER (PARTITION BY execution_id, op_id ORDER BY attempt))::BIGINT AS cumulative_seconds,
       ts + to_seconds(cumulative_seconds + if(op_action = 'RETRY', coalesce(delay_seconds, 0), 0)) AS run_at
FROM ahead
