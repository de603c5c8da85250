-- Payloads delivered at two or more offsets of one partition.
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS copies
FROM topic_log WHERE payload IS NOT NULL AND octet_length(payload) > 4
GROUP BY topic, kafka_partition, payload HAVING count(*) >= 2
