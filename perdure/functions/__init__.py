"""Column expressions for statuses, ids, delays, completion rules, JSON payloads and tasks."""
