-- The stretches of three or more failed attempts of a run on one table.
WITH attempts AS (SELECT DISTINCT * FROM write_attempts),
ordered AS (
    SELECT *, row_number() OVER as_started AS place, lead(started_ts) OVER as_started AS next_ts
    FROM attempts
    WINDOW as_started AS (PARTITION BY run_id, dataset ORDER BY started_ts, request_id, attempt_no)
),
failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id, dataset ORDER BY place) AS stretch
    FROM ordered
    WHERE status IS DISTINCT FROM 'ok'
)
SELECT run_id,
    dataset,
    (row_number() OVER (PARTITION BY run_id, dataset ORDER BY stretch))::INTEGER AS episode_no,
    min(started_ts) AS first_ts,
    max(started_ts) AS last_ts,
    count(*) AS attempts,
    count(DISTINCT request_id) AS requests,
    last(next_ts ORDER BY place) AS recovered_ts
FROM failed
GROUP BY run_id, dataset, stretch
HAVING count(*) >= 3
