SELECT execution_id, op_name, count(*) AS operation_count,
       first(op_id ORDER BY first_seq) AS first_op_id, first(status ORDER BY first_seq) AS first_status,
       last(op_id ORDER BY first_seq) AS last_op_id, last(status ORDER BY first_seq) AS last_status
FROM operations WHERE op_name IS NOT NULL AND op_type != 'EXECUTION' GROUP BY ALL
