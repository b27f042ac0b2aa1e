SELECT item_id, fanout_id, idx, if(problem IS NULL, 'SUCCEEDED', 'FAILED') AS status, amount, problem AS error_type,
       CASE problem WHEN 'BadQuantity' THEN 'the quantity is not one to six digits'
            WHEN 'NoPrice' THEN 'the item has no unit price' END AS error_message
FROM items JOIN fanouts USING (fanout_id) WHERE kind = 'MAP'
