SELECT execution_id, op_id, arg_max(status, seq) AS status, max(seq) AS last_seq, arg_min(ts, seq) AS started_at,
       count(*) AS update_count, count(*) FILTER (op_action IN ('FAIL', 'RETRY')) AS failed_attempts,
       arg_max(payload, seq) AS payload,
       max(CASE WHEN received_at < TIMESTAMPTZ '2026-03-06 00:00:00+00' THEN 1
                WHEN received_at < TIMESTAMPTZ '2026-03-11 00:00:00+00' THEN 2 ELSE 3 END) AS last_load
FROM updates GROUP BY ALL
