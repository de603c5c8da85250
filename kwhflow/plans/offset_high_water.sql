-- Next offset and message count per topic partition.
SELECT topic, kafka_partition, max(kafka_offset) + 1 AS next_offset, count(*) AS messages
FROM topic_log GROUP BY topic, kafka_partition
