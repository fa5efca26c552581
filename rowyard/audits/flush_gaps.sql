-- The periods of over ten minutes in which a run wrote nothing to a table.
WITH attempts AS (SELECT DISTINCT * FROM write_attempts),
runs AS (SELECT run_id, [min(started_ts), max(started_ts)] AS bounds FROM attempts GROUP BY run_id),
instants AS (
    SELECT run_id, dataset, started_ts AS instant FROM attempts WHERE status = 'ok'
    UNION
    SELECT run_id, dataset, unnest(bounds) FROM attempts JOIN runs USING (run_id)
),
gaps AS (
    SELECT run_id, dataset,
        instant AS gap_start,
        lead(instant) OVER (PARTITION BY run_id, dataset ORDER BY instant) AS gap_end
    FROM instants
    QUALIFY gap_end > gap_start + INTERVAL 10 MINUTE
)
SELECT gaps.*, count(request_id) AS failed_attempts
FROM gaps
LEFT JOIN attempts ON attempts.run_id = gaps.run_id AND attempts.dataset = gaps.dataset
    AND started_ts > gap_start AND started_ts < gap_end
GROUP BY ALL
