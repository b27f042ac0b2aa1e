WITH stages(stage_name, op_id, first_run, row_count) AS (
    SELECT 'load', sha256('1'), 1, count(*) FROM items
    UNION ALL SELECT 'valid', sha256(sha256('2') || '-1'), 1, count(amount) FROM items
    UNION ALL SELECT 'totals', sha256(sha256('2') || '-2'), 2, count(DISTINCT fanout_id)
    FROM items WHERE problem IS NULL
    UNION ALL SELECT 'publish', sha256('3'), 2, count(DISTINCT fanout_id)
              FROM items JOIN fanouts USING (fanout_id) WHERE problem IS NULL
)
SELECT run_no, stage_name, if(run_no = first_run, 'COMPUTED', 'CACHED') AS outcome, op_id, row_count
FROM stages JOIN (VALUES (1), (2)) AS runs(run_no) ON run_no >= first_run
