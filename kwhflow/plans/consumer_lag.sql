-- Distance from the stored position to the end of each reading-topic partition.
WITH ends AS (
  SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset, min(kafka_offset) AS earliest
  FROM topic_log WHERE topic = 'meter-readings' GROUP BY kafka_partition
), led AS (
  SELECT kafka_partition, max(kafka_offset) AS committed FROM offset_ledger
  WHERE topic = 'meter-readings' GROUP BY kafka_partition
)
SELECT e.kafka_partition, l.committed, e.end_offset,
       e.end_offset - coalesce(l.committed, e.earliest) AS lag
FROM ends e LEFT JOIN led l USING (kafka_partition)
