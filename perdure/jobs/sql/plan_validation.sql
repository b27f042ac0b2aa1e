SELECT node_id, list_filter([
           if(op_type IS NULL, 'SUBTYPE', NULL),
           if(op_name = '', 'NAME_EMPTY', NULL),
           if(length(op_name) > if(sub_type = 'WaitForCallback', 246, 256), 'NAME_LENGTH', NULL),
           if(regexp_matches(op_name, '[^ -~]'), 'NAME_CHARS', NULL),
           if(wait_seconds < 1 OR timeout_seconds < 1 OR heartbeat_seconds < 1
              OR (sub_type = 'Wait' AND wait_seconds IS NULL), 'DURATION', NULL),
           if(max_attempts < 1 OR max_concurrency < 1, 'COUNT', NULL)
       ], lambda v: v IS NOT NULL) AS violations,
       (SELECT count(*) FROM executions e WHERE e.workflow = n.workflow AND e.revision = n.revision) AS execution_count
FROM plan_nodes n LEFT JOIN sub_types USING (sub_type)
