SELECT i.item_id, i.fanout_id,
       CASE WHEN ok THEN 'SUCCEEDED' WHEN NOT ok THEN 'FAILED' WHEN reason != 'PENDING' THEN 'SKIPPED'
            ELSE 'PENDING' END AS status,
       r.completion_no
FROM fanout_items i JOIN limits USING (fanout_id) LEFT JOIN decisions d USING (fanout_id)
LEFT JOIN reports r ON r.item_id = i.item_id AND r.fanout_id = i.fanout_id AND r.completion_no <= d.completion_no
WHERE NOT invalid
