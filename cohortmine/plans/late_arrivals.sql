-- Per file: lines, lines landing more than a day after the file's first line, largest delay.
WITH t AS (
    SELECT source_path, epoch_us(received_at) AS us,
           min(epoch_us(received_at)) OVER (PARTITION BY source_path) AS first_us
    FROM registry_lines
)
SELECT source_path, count(*) AS lines,
       count(*) FILTER (WHERE us - first_us > 86400000000) AS late_lines,
       CAST(max(floor((us - first_us) / 86400000000)) AS INTEGER) AS max_delay_days
FROM t GROUP BY source_path
