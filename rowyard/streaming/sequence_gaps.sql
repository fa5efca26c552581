-- The runs of numbers missing between each connection's seen ones.
WITH seen AS (
    SELECT connection_id,
        seq_no,
        lag(seq_no) OVER (PARTITION BY connection_id ORDER BY seq_no) AS previous
    FROM inbound_messages
    WHERE connection_id IS NOT NULL AND seq_no IS NOT NULL
)
SELECT connection_id,
    previous + 1 AS first_missing,
    seq_no - 1 AS last_missing,
    try_cast(seq_no::HUGEINT - previous - 1 AS BIGINT) AS missing_count
FROM seen
WHERE seq_no::HUGEINT - previous > 1
