-- The destination ids that a run used for more than one dataset.
WITH attempts AS (SELECT DISTINCT * FROM write_attempts),
arrivals AS (
    SELECT run_id, destination, dataset, min(started_ts) AS first_ts FROM attempts GROUP BY ALL
),
clashes AS (
    SELECT run_id, destination, count(*) AS datasets, list_sort(list(first_ts))[2] AS clash_ts
    FROM arrivals
    GROUP BY ALL
    HAVING datasets > 1
)
SELECT run_id,
    destination,
    datasets,
    min(field_count) AS min_fields,
    max(field_count) AS max_fields,
    count(*) AS attempts,
    count(*) FILTER (status = 'invalid') AS invalid_attempts,
    clash_ts
FROM attempts JOIN clashes USING (run_id, destination)
GROUP BY ALL
