-- Each station's rows per shard, checked against the directory.
SELECT q.measurepointid, q.table_index, count(*) AS rows,
       bool_or(d.table_index IS NOT NULL) AS in_directory,
       coalesce(bool_or(list_contains(d.stations, q.measurepointid)), false) AS listed
FROM quarter_hour_loads q LEFT JOIN shard_directory d ON q.table_index = d.table_index
WHERE q.measurepointid IS NOT NULL
GROUP BY q.measurepointid, q.table_index
