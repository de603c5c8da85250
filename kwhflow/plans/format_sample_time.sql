-- Timestamp sample times as text.
SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no,
       strftime(sampletime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS sample_time
FROM cumulative_loads
