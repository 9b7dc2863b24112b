-- Period requests that gave no day, with the first reason.
WITH bounds AS (
  SELECT request_id, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(start_date, '0000')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(end_date, '0000')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM period_requests
)
SELECT request_id, start_date, end_date,
       CASE WHEN start_date IS NULL THEN 'missing_start'
            WHEN end_date IS NULL THEN 'missing_end'
            WHEN s IS NULL THEN 'bad_start'
            WHEN e IS NULL THEN 'bad_end'
            ELSE 'reversed' END AS reason
FROM bounds WHERE s IS NULL OR e IS NULL OR s > e
