WITH ran AS (
    SELECT fanout_id, idx, count(amount) OVER so_far AS successes, count(problem) OVER so_far AS failures,
           sum(amount) OVER so_far AS worth
    FROM items WINDOW so_far AS (PARTITION BY fanout_id ORDER BY idx)
), stops AS (
    SELECT ran.*, CASE WHEN successes >= min_successful THEN 'MIN_SUCCESSFUL_REACHED'
                       WHEN failures > tolerated_failures OR failures > total * tolerated_fraction
                           THEN 'FAILURE_TOLERANCE_EXCEEDED'
                       WHEN idx + 1 = total THEN 'ALL_COMPLETED' END AS stop
    FROM ran JOIN limits USING (fanout_id) WHERE stop IS NOT NULL AND NOT invalid
    QUALIFY idx = min(idx) OVER (PARTITION BY fanout_id)
)
SELECT fanout_id, total, coalesce(stop, if(invalid, 'INVALID', 'ALL_COMPLETED')) AS reason,
       coalesce(successes, 0) AS succeeded, coalesce(failures, 0) AS failed, total - succeeded - failed AS skipped,
       coalesce(worth, 0)::BIGINT AS amount
FROM limits LEFT JOIN stops USING (fanout_id)
