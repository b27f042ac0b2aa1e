SELECT fanout_id, item_id, completed_at, ok, payload, error_type,
       epoch_us(lead(completed_at) OVER (PARTITION BY fanout_id ORDER BY completion_no)) - epoch_us(completed_at)
            AS lead_micros
FROM reports QUALIFY completion_no = 1
