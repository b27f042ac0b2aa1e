SELECT item_id, fanout_id, if(ok IS NULL, 'RUN', 'CACHED') AS origin,
       if(coalesce(ok, problem IS NULL), 'SUCCEEDED', 'FAILED') AS status,
       if(ok IS NULL, amount::VARCHAR, payload) AS payload, if(ok IS NULL, problem, error_type) AS error_type
FROM items LEFT JOIN reports USING (item_id, fanout_id)
