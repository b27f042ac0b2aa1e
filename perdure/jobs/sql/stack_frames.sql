WITH frames AS (
    SELECT *, if(regexp_full_match(frame, '([^|]*\|){3}-?[0-9]{1,9}'), string_split(frame, '|'), NULL) AS parts
    FROM (SELECT execution_id, error_type, unnest(error.stack_trace) AS frame,
                 generate_subscripts(error.stack_trace, 1) AS n FROM updates)
)
SELECT error_type, parts[1] AS class_name, parts[2] AS method_name, parts[3] AS file_name, parts[4]::INT AS line_no,
       count(*) AS frame_count, count(*) FILTER (n = 1) AS top_count, count(DISTINCT execution_id) AS execution_count
FROM frames GROUP BY ALL
