SELECT execution_id, op_id, status, signal_id, ended_at, heartbeats FROM settled_callbacks
