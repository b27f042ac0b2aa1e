WITH closings AS (
    SELECT execution_id, 1 AS source, seq AS n, ts, op_action = 'SUCCEED' AS ok
    FROM updates WHERE op_type = 'EXECUTION' AND terminal
    UNION ALL
    SELECT execution_id, 2, event_no, ts, event_type = 'EXECUTION_SUCCEEDED'
    FROM history WHERE regexp_full_match(event_type, 'EXECUTION_(SUCCEEDED|FAILED|TIMED_OUT|STOPPED)')
), ends AS (
    SELECT * FROM closings QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY source, n DESC) = 1
), runs AS (
    SELECT execution_id, count(*) AS runs, sum(epoch_us(ended_at) - epoch_us(started_at)) AS busy
    FROM invocations GROUP BY ALL
)
SELECT workflow, revision, (started_at AT TIME ZONE 'UTC')::DATE AS start_day, count(*) AS execution_count,
       count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed, count(*) FILTER (ok IS NULL) AS pending,
       coalesce(sum(runs), 0)::BIGINT AS invocation_count, coalesce(sum(busy), 0)::BIGINT AS busy_micros,
       coalesce(sum(epoch_us(ts) - epoch_us(started_at)), 0)::BIGINT AS elapsed_micros
FROM executions LEFT JOIN ends USING (execution_id) LEFT JOIN runs USING (execution_id) GROUP BY ALL
