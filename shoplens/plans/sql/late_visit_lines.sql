-- Visit lines logged over an hour before an earlier line of the same file.
WITH lines AS (
  SELECT DISTINCT file_name, line_no, logged_at FROM visit_log
), prior AS (
  SELECT *, max(epoch_us(logged_at)) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM lines
)
SELECT file_name, line_no, logged_at, (prior_us - epoch_us(logged_at)) / 1e6 AS lag_seconds
FROM prior WHERE prior_us - epoch_us(logged_at) > 3600000000
