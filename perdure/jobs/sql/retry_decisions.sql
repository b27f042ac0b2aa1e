SELECT *, [5, 10, 20, 40, 60][attempt]::BIGINT AS exponential_seconds,
       [1, 2, 3, 4, 5][attempt]::BIGINT AS linear_capped_seconds,
       [2, 5, 8, 11][attempt]::BIGINT AS linear_seconds, [2, 2][attempt]::BIGINT AS fixed_seconds
FROM (
    SELECT execution_id, seq, op_id, (row_number() OVER (PARTITION BY execution_id, op_id ORDER BY seq))::INT AS attempt
    FROM updates WHERE op_type = 'STEP' AND op_action IN ('RETRY', 'FAIL')
)
