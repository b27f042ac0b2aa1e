WITH tried AS (
    SELECT f.fanout_id, fanout_name, attempt, count(item_id) AS failed_items,
           arg_min_null(faults[attempt], item_id) AS error_type
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM fanouts) f
    LEFT JOIN fanout_items i ON i.fanout_id = f.fanout_id AND len(faults) >= attempt
    GROUP BY ALL
)
SELECT fanout_id, attempt,
       CASE WHEN failed_items = 0 THEN 'SUCCEEDED' WHEN attempt < 3 THEN 'RETRIED' ELSE 'FAILED' END AS outcome,
       failed_items, error_type,
       if(outcome = 'RETRIED', coalesce(fanout_name, 'retry') || '-backoff-' || attempt, NULL) AS wait_name,
       if(outcome = 'RETRIED', 2, NULL) AS wait_seconds
FROM tried QUALIFY lag(failed_items, 1, 1) OVER (PARTITION BY fanout_id ORDER BY attempt) > 0
