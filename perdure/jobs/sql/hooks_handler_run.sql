WITH steps AS (
    SELECT fanout_id, item_id, 'call-' || item_id AS op_name, coalesce(len(faults), 0) >= 3 AS fails,
           least(coalesce(len(faults), 0) + 1, 3) AS last_run, faults[3] AS error_type
    FROM fanout_items SEMI JOIN fanouts USING (fanout_id)
), works AS (
    SELECT fanout_id, 'work' AS op_name, coalesce(bool_or(fails), false) AS fails,
           coalesce(max(last_run), 1) AS last_run,
           first(error_type ORDER BY item_id) FILTER (fails) AS error_type
    FROM fanouts LEFT JOIN steps USING (fanout_id) GROUP BY fanout_id
), calls AS (
    SELECT *, if(fails, 'FAILED', 'SUCCEEDED') AS status FROM (FROM steps UNION ALL BY NAME FROM works)
), visits AS (
    SELECT *, unnest(generate_series(1, last_run)) AS run_no FROM calls
), runs AS (
    SELECT *, unnest(generate_series(1, final_run)) AS run_no
    FROM (SELECT *, last_run + if(fails, 0, 1) AS final_run FROM calls WHERE item_id IS NULL)
)
SELECT fanout_id, run_no, hook, op_name, if(item_id IS NULL OR hook = 'OPERATION_START', NULL, run_no) AS attempt,
       NULL::VARCHAR AS status, NULL::VARCHAR AS error_type
FROM (SELECT *, unnest(['OPERATION_START', 'FUNCTION_START', 'FUNCTION_END']) AS hook FROM visits)
UNION ALL SELECT fanout_id, last_run, 'OPERATION_END', op_name, NULL, status, error_type FROM calls
UNION ALL SELECT fanout_id, last_run, 'OPERATION_START', 'pause', NULL, NULL, NULL FROM works WHERE NOT fails
UNION ALL SELECT fanout_id, last_run + 1, 'OPERATION_END', 'pause', NULL, 'SUCCEEDED', NULL FROM works WHERE NOT fails
UNION ALL SELECT fanout_id, run_no, 'RUN_START', 'handler', NULL, NULL, NULL FROM runs
UNION ALL SELECT fanout_id, run_no, 'RUN_END', 'handler', NULL, if(run_no = final_run, status, 'PENDING'),
                 if(run_no = final_run, error_type, NULL) FROM runs
