-- Start offset per reading-topic partition: the ledger's, else the earliest.
WITH parts AS (
  SELECT kafka_partition, min(kafka_offset) AS earliest FROM topic_log
  WHERE topic = 'meter-readings' GROUP BY kafka_partition
), led AS (
  SELECT kafka_partition, max(kafka_offset) AS stored FROM offset_ledger
  WHERE topic = 'meter-readings' GROUP BY kafka_partition
)
SELECT p.kafka_partition, coalesce(l.stored, p.earliest) AS start_offset, l.stored IS NOT NULL AS from_ledger
FROM parts p LEFT JOIN led l USING (kafka_partition)
