WITH timed AS (
    SELECT *, epoch_us(if(terminal, ts, (FROM clock))) - epoch_us(first_ts) AS micros
    FROM operations JOIN executions USING (execution_id) WHERE op_type != 'EXECUTION'
)
SELECT workflow, op_type, regexp_replace(op_name, '-[0-9]+$', '') AS base_name, count(*) AS operation_count,
       count(*) FILTER (NOT terminal) AS open_count, avg(micros) AS mean_micros, max(micros) AS max_micros
FROM timed GROUP BY ALL
