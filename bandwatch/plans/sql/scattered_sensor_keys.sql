SELECT topic, id, count(*) AS partitions,
       first(partition_no ORDER BY n DESC, partition_no) AS home_partition,
       sum(n)::BIGINT AS records, (sum(n) - max(n))::BIGINT AS records_elsewhere
FROM (SELECT topic, id, partition_no, count(*) AS n FROM ${logged_readings} GROUP BY ALL)
WHERE id IS NOT NULL
GROUP BY topic, id
HAVING count(*) > 1
