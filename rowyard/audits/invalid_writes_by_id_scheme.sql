-- The invalid writes of runs with bare, prefixed and mixed destination ids.
WITH attempts AS (
    SELECT *, avg(regexp_full_match(destination, '[0-9]+')::INT) OVER (PARTITION BY run_id) AS bare
    FROM (SELECT DISTINCT * FROM write_attempts)
)
SELECT CASE bare WHEN 1 THEN 'bare' WHEN 0 THEN 'prefixed' ELSE 'mixed' END AS id_scheme,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (status = 'invalid') AS runs_with_invalid,
    count(*) AS attempts,
    count(*) FILTER (status = 'invalid') AS invalid_attempts,
    invalid_attempts / count(*) AS invalid_rate
FROM attempts
GROUP BY id_scheme
