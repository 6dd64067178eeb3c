-- Offsets per 5 s arrival batch and partition.
WITH b AS (
    SELECT floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5 AS bsec, kafka_partition, kafka_offset FROM ad_click_lines
)
SELECT make_timestamp(bsec * 1000000) AS batch_start, kafka_partition, min(kafka_offset) AS from_offset,
       max(kafka_offset) + 1 AS until_offset, count(*) AS n
FROM b GROUP BY bsec, kafka_partition
