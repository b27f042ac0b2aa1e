SELECT execution_id, op_id, list(event_no ORDER BY event_no) AS event_nos,
       list(event_type ORDER BY event_no) AS event_types,
       arg_min(ts, event_no) AS first_at, arg_max(ts, event_no) AS last_at
FROM history WHERE op_id IS NOT NULL GROUP BY ALL
