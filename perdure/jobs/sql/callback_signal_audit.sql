WITH owners AS (
    SELECT * FROM updates WHERE op_type = 'CALLBACK' AND op_action = 'START'
    QUALIFY row_number() OVER (PARTITION BY callback_id ORDER BY ts, execution_id, seq) = 1
), screened AS (
    SELECT s.*, execution_id, op_id,
           CASE WHEN op_id IS NULL THEN 'UNKNOWN_CALLBACK'
                WHEN kind NOT IN ('SUCCEED', 'FAIL', 'HEARTBEAT') THEN 'UNKNOWN_KIND'
                WHEN s.ts < o.ts THEN 'TOO_EARLY' END AS refusal,
           coalesce(timeout_seconds >= 1 AND s.ts > o.ts + to_seconds(timeout_seconds), false) AS late
    FROM signals s LEFT JOIN owners o USING (callback_id)
)
SELECT signal_id, execution_id, op_id,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN bool_or(refusal IS NULL AND NOT late AND kind != 'HEARTBEAT') OVER earlier THEN 'ALREADY_ANSWERED'
            WHEN late THEN 'TOO_LATE' ELSE 'ACCEPTED' END AS verdict
FROM screened
WINDOW earlier AS (PARTITION BY callback_id ORDER BY ts, signal_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
