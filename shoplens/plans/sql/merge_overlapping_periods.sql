-- Maximal runs of consecutive requested days with the requests inside.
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
), ordered AS (
  SELECT *, max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM ranges
), marked AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach + 1 THEN 1 ELSE 0 END) OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run_id
  FROM ordered
)
SELECT min(s) AS run_start, max(e) AS run_end, count(*) AS requests FROM marked GROUP BY run_id
