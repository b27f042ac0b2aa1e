WITH changes AS (
    SELECT *, lag(status) OVER so_far AS old_status, lag(terminal, 1, false) OVER so_far AS after_terminal
    FROM updates WINDOW so_far AS (PARTITION BY execution_id, op_id ORDER BY seq)
    QUALIFY old_status IS DISTINCT FROM status
)
SELECT execution_id, seq, op_id, old_status, status AS new_status,
       epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY execution_id, op_id ORDER BY seq)) AS held_micros,
       after_terminal
FROM changes
