SELECT execution_id, op_id, status,
       CASE WHEN status IN ('SUCCEEDED', 'CANCELLED') THEN status
            WHEN op_type = 'CHAINED_INVOKE' THEN 'INVOKE_' || status
            WHEN op_type = 'CALLBACK' AND status != 'STOPPED' THEN 'CALLBACK_' || status
            WHEN status != 'FAILED' OR op_type NOT IN ('STEP', 'CONTEXT') THEN 'UNEXPECTED'
            WHEN op_type = 'STEP' AND sub_type = 'WaitForCondition' THEN 'CONDITION_FAILED'
            WHEN op_type = 'STEP' THEN if(error_type = 'StepInterrupted', 'STEP_INTERRUPTED', 'STEP_FAILED')
            WHEN sub_type = 'MapIteration' THEN 'MAP_ITERATION_FAILED'
            WHEN sub_type = 'ParallelBranch' THEN 'PARALLEL_BRANCH_FAILED'
            WHEN sub_type = 'WaitForCallback' THEN 'WAIT_FOR_CALLBACK_FAILED' ELSE 'CHILD_FAILED' END AS outcome,
       if(outcome = status, NULL, error_type) AS error_type,
       if(outcome = status, NULL, error.error_message) AS error_message
FROM operations WHERE terminal AND op_type != 'EXECUTION'
