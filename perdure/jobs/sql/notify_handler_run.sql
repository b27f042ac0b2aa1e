WITH members AS (
    SELECT execution_id, started_at, input ->> '$.tags[*]' AS tags FROM inputs
    WHERE workflow = 'notify-member' AND json_type(input, '$.tags') = 'ARRAY'
      AND len(list_filter(json_extract(input, '$.tags[*]'), lambda t: json_type(t) IS DISTINCT FROM 'VARCHAR')) = 0
), branches AS (
    SELECT execution_id, started_at, tag, sha256(sha256('1') || '-' || branch_no) AS branch_id
    FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS branch_no FROM members)
), calls(execution_id, started_at, op_id, parent_id, op_name, sub_type, begins, ends, sent) AS (
    SELECT execution_id, started_at, sha256('1'), NULL, 'notify', 'Parallel', 0, if(tags = [], 0, 10), NULL FROM members
    UNION ALL
    SELECT execution_id, started_at, sha256(branch_id || '-1'), sha256('1'), 'pause', 'Wait', 0, 10, NULL FROM branches
    UNION ALL
    SELECT execution_id, started_at, sha256(branch_id || '-2'), sha256('1'), 'send', 'Step', 10, 10, tag FROM branches
    UNION ALL
    SELECT execution_id, started_at, sha256('2'), NULL, 'finalize', 'Wait',
           if(tags = [], 0, 10), if(tags = [], 5, 15), NULL
    FROM members
)
SELECT execution_id, op_id, parent_id, op_name, sub_type,
       if(started_at + to_seconds(ends) <= now, 'SUCCEEDED', 'STARTED') AS status,
       if(status = 'SUCCEEDED', started_at + to_seconds(ends), NULL) AS ended_at, sent
FROM calls, clock WHERE started_at + to_seconds(begins) <= now
