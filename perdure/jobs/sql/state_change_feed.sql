WITH dated AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day FROM updates
), snapshots AS (
    SELECT execution_id, op_id, snapshot_day, arg_max(status, seq) AS new_status, max(seq) AS seq
    FROM (SELECT DISTINCT execution_id, op_id, arrival_day AS snapshot_day FROM dated)
    JOIN dated USING (execution_id, op_id) WHERE arrival_day <= snapshot_day GROUP BY ALL
)
SELECT *, lag(new_status) OVER (PARTITION BY execution_id, op_id ORDER BY snapshot_day) AS old_status
FROM snapshots QUALIFY old_status IS DISTINCT FROM new_status
