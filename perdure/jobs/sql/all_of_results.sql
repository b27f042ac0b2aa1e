WITH awaited AS (
    SELECT fanout_id, min(item_id) FILTER (ok IS NOT TRUE) AS blocking_item_id,
           arg_min_null(ok, item_id) FILTER (ok IS NOT TRUE) AS reported,
           arg_min_null(error_type, item_id) FILTER (ok IS NOT TRUE) AS error_type,
           list(payload ORDER BY item_id) AS results
    FROM fanout_items LEFT JOIN reports USING (item_id, fanout_id) GROUP BY ALL
)
SELECT fanout_id, CASE WHEN blocking_item_id IS NULL THEN 'SUCCEEDED' WHEN reported IS NULL THEN 'PENDING'
            ELSE 'FAILED' END AS status,
       blocking_item_id, error_type, if(status = 'SUCCEEDED', coalesce(results, []), NULL) AS payloads
FROM fanouts LEFT JOIN awaited USING (fanout_id) WHERE kind = 'PARALLEL'
