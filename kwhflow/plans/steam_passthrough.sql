-- Steam readings copied with their request's period; a missing value is 0.
WITH req AS (
  SELECT request_id, received_at, tag_flag, time_type,
         CASE lower(tag_flag) WHEN 'curkwhrec' THEN 'power' WHEN 'totalvaporflow' THEN 'steam' END AS measure
  FROM meter_requests WHERE channel = 'json'
),
rd AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, meter_id, tag, sample_time, value
  FROM meter_readings
),
jr AS (
  SELECT rd.*, req.received_at, req.tag_flag, req.time_type, req.measure
  FROM rd JOIN req USING (request_id)
)
SELECT request_id, seq, time_type AS period, meter_id AS id, tag, sample_time,
       coalesce(value, 0) AS value
FROM jr WHERE measure = 'steam'
