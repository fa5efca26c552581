-- Each run's first permanent error, and the rows written before it.
WITH attempts AS (SELECT DISTINCT * FROM write_attempts),
failures AS (
    SELECT DISTINCT ON (run_id) run_id, started_ts AS failed_ts, dataset, status
    FROM attempts
    WHERE status NOT IN ('ok', 'unavailable', 'throttled', 'timeout')
    ORDER BY run_id, started_ts, request_id, attempt_no
)
SELECT run_id,
    min(started_ts) AS run_start_ts,
    failed_ts,
    failures.dataset,
    failures.status,
    (epoch_us(failed_ts) - epoch_us(min(started_ts))) // 1000000 AS seconds_to_failure,
    coalesce(sum(rows_sent) FILTER (
        attempts.status = 'ok' AND (failed_ts IS NULL OR started_ts < failed_ts)
    ), 0)::BIGINT AS rows_before
FROM attempts LEFT JOIN failures USING (run_id)
GROUP BY run_id, failed_ts, failures.dataset, failures.status
