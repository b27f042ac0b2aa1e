WITH RECURSIVE sized AS (
    SELECT execution_id, invocation_id, seq, concat(op_id, op_type, op_action, payload) AS content,
           100 + length(regexp_replace(content, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS size
    FROM updates WHERE invocation_id IS NOT NULL
), numbered AS MATERIALIZED (
    SELECT execution_id, invocation_id, seq, size,
           row_number() OVER (PARTITION BY execution_id, invocation_id ORDER BY seq) AS n
    FROM sized
), packed AS (
    SELECT *, 1 AS batch_no, 1 AS held, size AS filled FROM numbered WHERE n = 1
    UNION ALL
    SELECT u.*, batch_no + (held = 200 OR filled + u.size > 768000)::INT,
           if(held = 200 OR filled + u.size > 768000, 0, held) + 1,
           if(held = 200 OR filled + u.size > 768000, 0, filled) + u.size
    FROM packed p JOIN numbered u
        ON u.execution_id = p.execution_id AND u.invocation_id = p.invocation_id AND u.n = p.n + 1
)
SELECT execution_id, invocation_id, batch_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*)::INT AS update_count, sum(size)::BIGINT AS batch_size
FROM packed GROUP BY ALL
