-- Days of each requested period, issues dated in it, and days with an issue.
WITH parts AS (
  SELECT issue_id, publisher, raw_date,
         CASE publisher
           WHEN 'Volga Evening Post' THEN regexp_full_match(raw_date, '(?i)(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s+(january|february|march|april|may|june|july|august|september|october|november|december)\s+([0-9]{1,2}),\s+([0-9]{4})')
           WHEN 'Harbour Chronicle' THEN regexp_full_match(raw_date, '(?i)(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s+([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})')
           WHEN 'Daily Meridian' THEN regexp_full_match(raw_date, '(?i)(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s+([0-9]{1,2})\s+(january|february|march|april|may|june|july|august|september|october|november|december)\s+([0-9]{4})')
         END AS fits,
         CASE publisher
           WHEN 'Volga Evening Post' THEN regexp_extract(raw_date, '^(?i)(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s+(january|february|march|april|may|june|july|august|september|october|november|december)\s+([0-9]{1,2}),\s+([0-9]{4})$', ['wd', 'm', 'd', 'y'])
           WHEN 'Harbour Chronicle' THEN regexp_extract(raw_date, '^(?i)(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s+([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})$', ['wd', 'd', 'm', 'y'])
           WHEN 'Daily Meridian' THEN regexp_extract(raw_date, '^(?i)(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s+([0-9]{1,2})\s+(january|february|march|april|may|june|july|august|september|october|november|december)\s+([0-9]{4})$', ['wd', 'd', 'm', 'y'])
         END AS g
  FROM newspaper_issues
), nums AS (
  SELECT *,
         CASE WHEN publisher = 'Harbour Chronicle' THEN
                CASE WHEN TRY_CAST(g.y AS INTEGER) >= 69 THEN 1900 + TRY_CAST(g.y AS INTEGER) ELSE 2000 + TRY_CAST(g.y AS INTEGER) END
              ELSE TRY_CAST(g.y AS INTEGER) END AS yy,
         CASE WHEN publisher = 'Harbour Chronicle' THEN TRY_CAST(g.m AS INTEGER)
              ELSE list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(g.m)) END AS mm,
         TRY_CAST(g.d AS INTEGER) AS dd
  FROM parts WHERE fits
), days AS (
  SELECT issue_id, g.wd AS written_weekday,
         CASE WHEN yy >= 1 THEN CAST(try_strptime(printf('%04d-%02d-%02d', yy, mm, dd), '%Y-%m-%d') AS DATE) END AS day
  FROM nums
), normalized AS (
  SELECT i.issue_id, i.publisher, i.raw_date, d.written_weekday, CAST(d.day AS TIMESTAMP) AS issued_at,
         CASE WHEN i.publisher IS NULL OR i.publisher NOT IN ('Volga Evening Post', 'Harbour Chronicle', 'Daily Meridian')
                THEN 'unknown_publisher'
              WHEN i.raw_date IS NULL THEN 'no_date'
              WHEN d.issue_id IS NOT NULL AND d.day IS NULL THEN 'no_such_day'
              WHEN d.issue_id IS NULL THEN 'bad_format'
         END AS reason
  FROM newspaper_issues i LEFT JOIN days d USING (issue_id)
), bounds AS (
  SELECT request_id, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(start_date, '0000')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(end_date, '0000')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM period_requests
), ranges AS (
  SELECT request_id, s, e FROM bounds WHERE s <= e
)
SELECT request_id, CAST(any_value(e - s) + 1 AS BIGINT) AS days, count(issue_id) AS issues, count(DISTINCT issued_at) AS issue_days
FROM ranges LEFT JOIN (SELECT * FROM normalized WHERE issued_at IS NOT NULL) ON issued_at BETWEEN s AND e
GROUP BY request_id
