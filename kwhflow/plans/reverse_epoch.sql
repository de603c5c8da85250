-- Parsed sample time and reverse-time number of every reading.
WITH rd AS (SELECT DISTINCT ON (request_id, seq) request_id, seq, sample_time FROM meter_readings)
SELECT request_id, seq, sample_time, try_strptime(regexp_extract(sample_time, '^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS parsed,
       9999999999999 - CAST(epoch(try_strptime(regexp_extract(sample_time, '^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS reverse
FROM rd
