-- Serving row key of every reading.
WITH rd AS (SELECT DISTINCT ON (request_id, seq) request_id, seq, meter_id, tag, sample_time FROM meter_readings)
SELECT request_id, seq,
       meter_id || '|' || tag || '|' ||
       CAST(9999999999999 - CAST(epoch(try_strptime(regexp_extract(sample_time, '^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS VARCHAR) AS row_key
FROM rd
