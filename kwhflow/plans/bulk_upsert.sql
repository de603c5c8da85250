-- Latest row per key, nulls included.
SELECT t_row, measurepointid, sampletime, measuretag, CAST(value1 AS DOUBLE) AS value1, unit
FROM (
  SELECT *, row_number() OVER (PARTITION BY t_row ORDER BY batch_id DESC, line_no DESC) AS rn
  FROM quarter_hour_loads WHERE t_row IS NOT NULL
) WHERE rn = 1
