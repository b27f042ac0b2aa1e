SELECT item_id, fanout_id, idx, coalesce(fanout_name, 'map') || '-iteration-' || idx AS iteration_name,
       sha256(sha256('1') || '-' || (idx + 1)) AS op_id
FROM items JOIN fanouts USING (fanout_id) WHERE kind = 'MAP'
