-- Periods in which a user's category stayed the same, by place in the purchase log.
WITH plines AS (
  SELECT DISTINCT file_name, line_no, logged_at, line FROM purchase_log WHERE line_no > 1
), pt AS (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM plines
), pcls AS (
  SELECT file_name, line_no, logged_at, line, text,
         CASE WHEN NOT coalesce(json_valid(text), false) THEN 'not_json'
              WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(text, '$.user_id') IS NULL THEN 'missing_user_id'
              WHEN json_type(text, '$.user_id') <> 'VARCHAR' THEN 'bad_user_id'
              WHEN json_type(text, '$.category') IS NULL THEN 'missing_category'
              WHEN json_type(text, '$.category') NOT IN ('VARCHAR', 'NULL') THEN 'bad_category'
         END AS reason
  FROM pt WHERE NOT regexp_full_match(text, '\s*')
), purchases AS (
  SELECT file_name, line_no, logged_at, json_extract_string(text, '$.user_id') AS user_id,
         json_extract_string(text, '$.category') AS category
  FROM pcls WHERE reason IS NULL
), begun AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND category IS NOT DISTINCT FROM lag(category) OVER w THEN 0 ELSE 1 END AS begins
  FROM purchases WINDOW w AS (PARTITION BY user_id ORDER BY file_name, line_no)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING) AS period FROM begun
), periods AS (
  SELECT user_id, period, min((file_name, line_no)) AS f, any_value(category) AS category, count(*) AS lines
  FROM numbered GROUP BY user_id, period
), following AS (
  SELECT *, lead(f) OVER (PARTITION BY user_id ORDER BY period) AS t FROM periods
)
SELECT user_id, f[1] AS from_file_name, f[2] AS from_line_no, t[1] AS to_file_name, t[2] AS to_line_no, category, lines
FROM following
