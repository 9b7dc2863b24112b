-- Per valid plate: reads, first and last read, distinct cameras.
WITH checked AS (
  SELECT read_id, camera_id, read_at, car_id, coalesce(regexp_full_match(car_id, '[АВЕКМНОРСТУХ]\p{Nd}{3}[АВЕКМНОРСТУХ]{2}\p{Nd}{2,3}'), false) AS is_valid
  FROM plate_reads
), validated AS (
  SELECT read_id, camera_id, read_at, car_id, is_valid,
         CASE WHEN is_valid THEN substr(car_id, 1, 6) END AS number,
         CASE WHEN is_valid THEN substr(car_id, 7) END AS region
  FROM checked
)
SELECT car_id, count(*) AS reads, min(read_at) AS first_read_at, max(read_at) AS last_read_at, count(DISTINCT camera_id) AS cameras FROM validated WHERE is_valid GROUP BY car_id
