WITH completions AS (
    SELECT fanout_id, item_id, ok, payload, error_type, row_number() OVER so_far AS completion_no,
           count(*) FILTER (ok) OVER so_far AS successes,
           sum(if(ok, coalesce(strlen(payload), 0), 0)) OVER so_far AS result_bytes
    FROM (SELECT DISTINCT * FROM item_reports) SEMI JOIN fanout_items USING (fanout_id, item_id)
    WINDOW so_far AS (PARTITION BY fanout_id ORDER BY completed_at, item_id)
), ends AS (
    SELECT fanout_id, completion_no AS cut,
           if(2 * successes > total, 'MIN_SUCCESSFUL_REACHED', 'ALL_COMPLETED') AS reason,
           kind = 'PARALLEL' OR result_bytes >= 262144 AS rebuilt
    FROM completions JOIN sized_fanouts USING (fanout_id)
    WHERE kind IN ('MAP', 'PARALLEL') AND (2 * successes > total OR completion_no = total)
    QUALIFY completion_no = min(completion_no) OVER (PARTITION BY fanout_id)
)
SELECT item_id, fanout_id, idx,
       CASE WHEN completion_no <= cut THEN if(ok, 'SUCCEEDED', 'FAILED') ELSE 'SKIPPED' END AS status,
       if(status = 'SUCCEEDED', payload, NULL) AS payload, if(status = 'FAILED', error_type, NULL) AS error_type,
       reason, rebuilt
FROM items JOIN ends USING (fanout_id) LEFT JOIN completions USING (fanout_id, item_id)
