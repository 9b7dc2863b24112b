-- Per log and file: lines delivered more than once and the extra copies.
WITH copies AS (
  SELECT 'visit' AS log_name, file_name, line_no, count(*) AS n FROM visit_log GROUP BY file_name, line_no
  UNION ALL
  SELECT 'purchase', file_name, line_no, count(*) FROM purchase_log GROUP BY file_name, line_no
)
SELECT log_name, file_name, count(*) AS lines_repeated, sum(n - 1) AS extra_rows
FROM copies WHERE n > 1 GROUP BY log_name, file_name
