-- Latest complete row per (shard, key) for shards the directory lists.
SELECT table_index, t_row, measurepointid, sampletime, measuretag, CAST(value1 AS DOUBLE) AS value1, unit
FROM (
  SELECT q.*, row_number() OVER (PARTITION BY q.table_index, t_row ORDER BY batch_id DESC, line_no DESC) AS rn
  FROM quarter_hour_loads q JOIN shard_directory d ON q.table_index = d.table_index
  WHERE t_row IS NOT NULL AND measurepointid IS NOT NULL AND sampletime IS NOT NULL
    AND measuretag IS NOT NULL AND value1 IS NOT NULL AND unit IS NOT NULL
) WHERE rn = 1
