-- Each request's outcome, and whether it broke the retry policy.
WITH attempts AS (SELECT DISTINCT * FROM write_attempts),
marked AS (
    SELECT *,
        attempt_no = max(attempt_no) OVER (PARTITION BY request_id) AS is_last,
        status IN ('unavailable', 'throttled', 'timeout') AS transient
    FROM attempts
)
SELECT request_id,
    count(*) AS attempts,
    count(*) FILTER (status = 'ok') AS ok_attempts,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_ms,
    max(status) FILTER (is_last) AS last_status,
    CASE WHEN ok_attempts > 0 THEN 'written'
        WHEN bool_or(is_last AND NOT transient) THEN 'rejected'
        WHEN bool_or(is_last AND transient) AND count(*) >= 11 THEN 'exhausted'
        ELSE 'unfinished' END AS outcome,
    count(*) > 11 OR count(*) FILTER (NOT is_last AND NOT transient) > 0 AS policy_broken
FROM marked
GROUP BY request_id
