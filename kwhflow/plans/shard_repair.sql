-- Complete rows of unknown shards go to the one shard that lists their station; the keys that such a row then wins.
WITH rows AS (
  SELECT q.*, d.table_index IS NOT NULL AS known
  FROM quarter_hour_loads q LEFT JOIN (SELECT DISTINCT table_index FROM shard_directory) d USING (table_index)
  WHERE t_row IS NOT NULL AND measurepointid IS NOT NULL AND sampletime IS NOT NULL
    AND measuretag IS NOT NULL AND value1 IS NOT NULL AND unit IS NOT NULL
), homes AS (
  SELECT station, min(table_index) AS home
  FROM (SELECT table_index, unnest(stations) AS station FROM shard_directory)
  GROUP BY station HAVING count(DISTINCT table_index) = 1
), placed AS (
  SELECT table_index, t_row, batch_id, line_no, value1, known, table_index AS sent_index FROM rows WHERE known
  UNION ALL
  SELECT home, t_row, batch_id, line_no, value1, known, table_index FROM rows JOIN homes ON measurepointid = station WHERE NOT known
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_index, t_row ORDER BY batch_id DESC, line_no DESC) AS place,
    arg_max(value1, (batch_id, line_no)) FILTER (known) OVER (PARTITION BY table_index, t_row) AS old_value1
  FROM placed
)
SELECT table_index, t_row, sent_index, CASE WHEN old_value1 IS NULL THEN 'insert' ELSE 'update' END AS action,
  CAST(old_value1 AS DOUBLE) AS old_value1, CAST(value1 AS DOUBLE) AS new_value1
FROM ranked WHERE place = 1 AND NOT known
