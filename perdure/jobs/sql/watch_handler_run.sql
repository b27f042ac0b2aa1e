WITH polled AS (
    SELECT *, row_number() OVER so_far AS turn, count(error_type) OVER so_far + (error_type IS NULL)::INT AS poll_no
    FROM (SELECT DISTINCT * FROM poll_readings) WINDOW so_far AS (PARTITION BY watch_id ORDER BY ts, reading_id)
), checked AS (
    SELECT *, row_number() OVER so_far AS check_no,
           (sum(if(error_type IS NULL, coalesce(gained, 0), 0)) OVER so_far)::BIGINT AS progress
    FROM polled WINDOW so_far AS (PARTITION BY watch_id, poll_no ORDER BY turn)
), judged AS (
    SELECT *, CASE WHEN error_type IN ('Rejected', 'Denied') OR error_type IS NOT NULL AND poll_no = 3 THEN 'FAILED'
                   WHEN error_type IS NOT NULL THEN 'PENDING'
                   WHEN progress >= 100 THEN 'SUCCEEDED'
                   WHEN check_no = 60 THEN 'EXCEEDED' ELSE 'PENDING' END AS status,
           CASE WHEN status != 'PENDING' THEN 0 WHEN error_type IS NULL THEN least(100 - progress, 300)
                WHEN error_type = 'Throttled' THEN 30 ELSE 5 END AS pause
    FROM checked
)
SELECT watch_id, status, poll_no AS polls, turn AS checks, progress, (sum(pause) OVER so_far)::BIGINT AS waited_seconds,
       last_value(error_type IGNORE NULLS) OVER so_far AS last_error
FROM judged WINDOW so_far AS (PARTITION BY watch_id ORDER BY turn)
QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY status = 'PENDING', if(status = 'PENDING', -turn, turn)) = 1
