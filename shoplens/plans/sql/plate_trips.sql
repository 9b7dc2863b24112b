-- Trips: valid reads of one plate, each less than half an hour after the one before.
WITH checked AS (
  SELECT read_id, camera_id, read_at, car_id, coalesce(regexp_full_match(car_id, '[АВЕКМНОРСТУХ]\p{Nd}{3}[АВЕКМНОРСТУХ]{2}\p{Nd}{2,3}'), false) AS is_valid
  FROM plate_reads
), begun AS (
  SELECT *, CASE WHEN read_at - lag(read_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM checked WHERE is_valid WINDOW w AS (PARTITION BY car_id ORDER BY read_at, read_id)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY car_id ORDER BY read_at, read_id ROWS UNBOUNDED PRECEDING) AS trip FROM begun
)
SELECT car_id, min(read_at) AS started_at, max(read_at) AS ended_at, first(camera_id ORDER BY read_at, read_id) AS first_camera,
       last(camera_id ORDER BY read_at, read_id) AS last_camera, count(*) AS reads, count(DISTINCT camera_id) AS cameras
FROM numbered GROUP BY car_id, trip
