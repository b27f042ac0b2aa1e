SELECT fanout_id, reason, successes AS succeeded, failures AS failed, decided_at FROM decisions
