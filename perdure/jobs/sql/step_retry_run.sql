WITH calls AS (
    SELECT item_id, faults, attempt, attempt <= coalesce(len(faults), 0) AS fails
    FROM (SELECT *, unnest(range(1, 7)) AS attempt FROM fanout_items)
)
SELECT item_id, if(fails, 'FAILED', 'SUCCEEDED') AS status, attempt::INT AS attempts,
       [0, 5, 15, 35, 75, 135][attempt]::BIGINT AS waited_seconds, faults[if(fails, attempt, attempt - 1)] AS last_error
FROM calls WHERE NOT fails OR attempt = 6 OR faults[attempt] IN ('Rejected', 'Denied')
QUALIFY attempt = min(attempt) OVER (PARTITION BY item_id)
