-- Requests covering each covered day.
WITH bounds AS (
  SELECT request_id, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(start_date, '0000')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(end_date, '0000')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM period_requests
), ranges AS (
  SELECT request_id, s, e FROM bounds WHERE s <= e
), days AS (
  SELECT request_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM ranges
)
SELECT day, count(DISTINCT request_id) AS requests FROM days GROUP BY day
