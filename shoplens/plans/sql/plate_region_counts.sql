-- Valid reads and distinct valid plates per region.
WITH checked AS (
  SELECT read_id, camera_id, read_at, car_id, coalesce(regexp_full_match(car_id, '[АВЕКМНОРСТУХ]\p{Nd}{3}[АВЕКМНОРСТУХ]{2}\p{Nd}{2,3}'), false) AS is_valid
  FROM plate_reads
), validated AS (
  SELECT read_id, camera_id, read_at, car_id, is_valid,
         CASE WHEN is_valid THEN substr(car_id, 1, 6) END AS number,
         CASE WHEN is_valid THEN substr(car_id, 7) END AS region
  FROM checked
)
SELECT region, count(*) AS reads, count(DISTINCT car_id) AS plates FROM validated WHERE is_valid GROUP BY region
