SELECT execution_id, op_id, arg_max(op_type, seq) AS op_type, arg_max(status, seq) AS status, max(seq) AS last_seq,
       (count(*) FILTER (op_action IN ('FAIL', 'RETRY')))::INT AS attempt,
       arg_max_null(error_type, seq) FILTER (op_action IN ('FAIL', 'RETRY')) AS error_type,
       arg_max(payload, seq) AS payload, arg_min(ts, seq) AS started_at
FROM updates GROUP BY ALL
