WITH served AS (
    SELECT item_id, coalesce(len(faults), 0) >= 3 AS fails, least(coalesce(len(faults), 0) + 1, 3) AS attempts
    FROM fanout_items
), runs AS (
    SELECT *, CASE WHEN run_no > attempts THEN ['begin', 'woke', 'end']
                   WHEN run_no = attempts AND NOT fails THEN ['begin', 'enter', 'try', 'leave']
                   ELSE ['begin', 'enter', 'try'] END AS messages
    FROM (SELECT *, unnest(generate_series(1, attempts + if(fails, 0, 1))) AS run_no FROM served)
)
SELECT item_id, run_no, line_no, message,
       CASE WHEN message = 'try' THEN 'call' WHEN message IN ('enter', 'leave') THEN 'work' END AS op_name,
       if(message = 'try', run_no, NULL) AS attempt, run_no > 1 AND message NOT IN ('try', 'end') AS suppressed
FROM (SELECT *, unnest(messages) AS message, generate_subscripts(messages, 1) AS line_no FROM runs)
