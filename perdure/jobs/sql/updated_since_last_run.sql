SELECT invocation_id, op_id, execution_id, count(*) AS update_count, arg_max(status, seq) AS status,
       arg_max(epoch_us(picked_up_at) - epoch_us(ts), seq) AS pickup_micros
FROM run_updates WHERE picked_up_at IS NOT NULL GROUP BY ALL
