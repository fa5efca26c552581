-- Each destination's writes and waits under flush intervals of 1, 5, 15 and 60 minutes.
WITH accepted AS (
    SELECT CASE tag WHEN 'wide' THEN 'ALL_TEST' ELSE 'INDIVIDUAL_TEST_' || route_key END AS dataset,
        emitted_ts,
        unnest([1, 5, 15, 60]) AS interval_minutes
    FROM keyed_rows
    WHERE (tag = 'wide' OR tag = 'narrow' AND regexp_full_match(route_key, '[1-9]|10'))
        AND (row_fields['id'] IS NULL OR regexp_full_match(row_fields['id'], '-?[0-9]+')
            AND try_cast(row_fields['id'] AS BIGINT) IS NOT NULL)
),
writes AS (
    SELECT dataset,
        interval_minutes,
        count(*) AS row_count,
        sum(epoch_us(flush_ts) - epoch_us(emitted_ts)) AS waited_us
    FROM (
        SELECT *,
            time_bucket(to_minutes(interval_minutes), emitted_ts, 'UTC')
                + to_minutes(interval_minutes) AS flush_ts
        FROM accepted
    )
    GROUP BY dataset, interval_minutes, flush_ts
)
SELECT dataset,
    interval_minutes,
    count(*) AS writes,
    sum(row_count) / count(*) AS mean_write_rows,
    max(row_count) AS largest_write_rows,
    (sum(waited_us) // (1000 * sum(row_count)))::BIGINT AS mean_wait_ms
FROM writes
GROUP BY ALL
