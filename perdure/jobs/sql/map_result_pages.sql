WITH outcomes AS (
    SELECT *, coalesce(sum(strlen(payload)) FILTER (ok) OVER whole, 0) >= 262144 AS stripped,
           bool_and(ok IS TRUE) OVER whole AS all_succeeded
    FROM items LEFT JOIN reports USING (item_id, fanout_id) WINDOW whole AS (PARTITION BY fanout_id)
)
SELECT fanout_id, idx // 1000 AS page_no,
       list(CASE WHEN ok THEN 'SUCCEEDED' WHEN NOT ok THEN 'FAILED' ELSE 'SKIPPED' END ORDER BY idx) AS statuses,
       list(if(ok AND NOT stripped, payload, NULL) ORDER BY idx) AS payloads,
       list(if(NOT ok AND NOT stripped, error_type, NULL) ORDER BY idx) AS error_types, stripped, all_succeeded
FROM outcomes GROUP BY ALL
