WITH closings AS (
    SELECT execution_id, event_no AS closing_no, event_type AS closing_type, ts AS closed_at
    FROM history WHERE regexp_full_match(event_type, 'EXECUTION_(SUCCEEDED|FAILED|TIMED_OUT|STOPPED)')
    QUALIFY event_no = min(event_no) OVER (PARTITION BY execution_id)
)
SELECT execution_id, closing_type, closed_at, count(*) AS event_count, max(event_no) AS last_event_no,
       coalesce(count(*) FILTER (event_no >= 1) >= any_value(closing_no), false) AS is_complete
FROM history LEFT JOIN closings USING (execution_id) WHERE closing_no IS NULL OR event_no <= closing_no GROUP BY ALL
