-- Power readings summed per (request, account, sample-time text).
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
),
power AS (
  SELECT request_id, received_at, time_type, meter_id AS account_id, sample_time,
         min(seq) AS seq, arg_min_null(tag, seq) AS tag,
         CAST(sum(CAST(coalesce(value, 0) AS DECIMAL(28,6))) AS DOUBLE) AS value,
         count(*) AS readings
  FROM jr
  WHERE measure = 'power' AND meter_id IS NOT NULL AND sample_time IS NOT NULL
    AND (value IS NULL OR isfinite(value))
  GROUP BY request_id, received_at, time_type, meter_id, sample_time
)
SELECT request_id, CAST(seq AS INTEGER) AS seq, account_id, sample_time, tag, value, readings
FROM power
