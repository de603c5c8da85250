-- Latest complete row per key of the cumulative table, time as text.
SELECT "row", measurepointid, strftime(sampletime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS sampletime,
       measuretag, CAST(value1 AS DOUBLE) AS value1, unit
FROM (
  SELECT *, row_number() OVER (PARTITION BY "row" ORDER BY batch_id DESC, line_no DESC) AS rn
  FROM cumulative_loads
  WHERE "row" IS NOT NULL AND measurepointid IS NOT NULL AND sampletime IS NOT NULL
    AND measuretag IS NOT NULL AND value1 IS NOT NULL AND unit IS NOT NULL
) WHERE rn = 1
