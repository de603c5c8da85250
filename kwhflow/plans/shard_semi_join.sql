-- Rows per shard index and whether the directory lists it.
SELECT q.table_index, count(*) AS rows,
       coalesce(bool_or(d.table_index IS NOT NULL), false) AS in_directory
FROM quarter_hour_loads q LEFT JOIN shard_directory d ON q.table_index = d.table_index
GROUP BY q.table_index
