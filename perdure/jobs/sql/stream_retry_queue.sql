WITH steps AS (
    SELECT *, op_action IN ('RETRY', 'FAIL') AND error IS NOT NULL AS fails FROM updates WHERE op_type = 'STEP'
), queue AS (
    SELECT execution_id, op_id, (count(*) FILTER (fails))::INT AS failures,
           arg_max_null(error_type, seq) FILTER (fails) AS error_type,
           max(seq) FILTER (op_action = 'SUCCEED') > max(seq) FILTER (fails) AS recovered,
           if(recovered, NULL, arg_max(ts, seq) FILTER (fails) + to_seconds([5, 10, 20, 40, 60][failures]))
                AS next_attempt_at
    FROM steps GROUP BY execution_id, op_id HAVING failures > 0
)
SELECT * EXCLUDE (recovered),
       CASE WHEN recovered THEN 'RECOVERED' WHEN failures >= 6 THEN 'EXHAUSTED'
            WHEN next_attempt_at <= (FROM clock) THEN 'READY' ELSE 'PENDING' END AS status
FROM queue
