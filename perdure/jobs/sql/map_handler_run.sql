WITH RECURSIVE maps AS (
    SELECT *, invalid OR coalesce(max_concurrency < 1, false) AS refused, least(max_concurrency, total) AS slots
    FROM limits WHERE kind = 'MAP'
), work AS MATERIALIZED (
    SELECT fanout_id, idx, slots, coalesce(len(faults), 0) < 3 AS ok,
           if(ok, 2 * coalesce(len(faults), 0) + 1, 4) AS takes
    FROM items JOIN maps USING (fanout_id) WHERE NOT refused
-- After each launch, the seconds at which the slots become free.
), queue AS (
    SELECT fanout_id, max(idx) AS idx, list_sort(list(takes)) AS free_at, NULL::BIGINT AS ends
    FROM work WHERE idx < slots GROUP BY fanout_id
    UNION ALL
    SELECT w.fanout_id, w.idx, list_sort(list_append(free_at[2:], free_at[1] + takes)), free_at[1] + takes
    FROM queue q JOIN work w ON w.fanout_id = q.fanout_id AND w.idx = q.idx + 1
), completions AS (
    SELECT fanout_id, coalesce(ends, takes) AS ends_after, row_number() OVER so_far AS completed,
           count(*) FILTER (ok) OVER so_far AS succeeded, count(*) FILTER (NOT ok) OVER so_far AS failed
    FROM work LEFT JOIN queue USING (fanout_id, idx)
    WINDOW so_far AS (PARTITION BY fanout_id ORDER BY coalesce(ends, takes), idx)
)
SELECT fanout_id, total,
       CASE WHEN succeeded >= min_successful THEN 'MIN_SUCCESSFUL_REACHED'
            WHEN failed > tolerated_failures OR failed > total * tolerated_fraction THEN 'FAILURE_TOLERANCE_EXCEEDED'
            WHEN completed = total THEN 'ALL_COMPLETED' END AS reason,
       created_at + to_seconds(ends_after) AS decided_at, succeeded, failed,
       least(slots - 1, total - completed) AS abandoned, total - completed - abandoned AS unlaunched
FROM completions JOIN maps USING (fanout_id)
WHERE reason IS NOT NULL QUALIFY completed = min(completed) OVER (PARTITION BY fanout_id)
UNION ALL
SELECT fanout_id, total, if(refused, 'INVALID', 'ALL_COMPLETED'), NULL, 0, 0, 0, total
FROM maps WHERE refused OR total = 0
