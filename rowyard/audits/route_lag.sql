-- How long after the shared table each per-key table finished the flushes that both have.
WITH lags AS (
    SELECT dataset,
        epoch_us(max(committed_ts)) - (
            SELECT epoch_us(max(committed_ts)) FROM stored_wide WHERE flush_id = narrow.flush_id
        ) AS lag_us
    FROM stored_narrow AS narrow
    GROUP BY dataset, flush_id
)
SELECT dataset,
    count(*) AS flushes,
    count(*) FILTER (lag_us > 300000000) AS late_flushes,
    floor(min(lag_us) / 1000)::BIGINT AS least_lag_ms,
    floor(max(lag_us) / 1000)::BIGINT AS greatest_lag_ms
FROM lags
WHERE lag_us IS NOT NULL
GROUP BY dataset
