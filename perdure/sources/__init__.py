"""Export readers and durable tables that persist across restarts."""
