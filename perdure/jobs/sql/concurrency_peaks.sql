WITH at_each_start AS (
    SELECT r.fanout_id, moment, count(*) AS running
    FROM (SELECT DISTINCT fanout_id, started_at AS moment FROM reports WHERE started_at < completed_at) m
    JOIN reports r ON r.fanout_id = m.fanout_id AND r.started_at <= moment AND moment < r.completed_at
    GROUP BY ALL
)
SELECT fanout_id, coalesce(running, 0) AS peak, moment AS peak_at, coalesce(peak > max_concurrency, false) AS over_limit
FROM fanouts LEFT JOIN at_each_start USING (fanout_id)
QUALIFY row_number() OVER (PARTITION BY fanout_id ORDER BY running DESC, moment) = 1
