-- The sliding windows in which over a fifth of at least ten rows are faulty.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_fields['id'], '-?[0-9]+')
            THEN try_cast(row_fields['id'] AS BIGINT) END AS id
    FROM keyed_rows
),
judged AS (
    SELECT *,
        CASE
            WHEN tag NOT IN ('wide', 'narrow') THEN 'unknown_tag'
            WHEN tag = 'narrow' AND NOT regexp_full_match(coalesce(route_key, ''), '[1-9]|10')
                THEN 'bad_key'
            WHEN row_fields['id'] IS NOT NULL AND id IS NULL THEN 'bad_id'
        END AS reason,
        CASE tag WHEN 'wide' THEN 'ALL_TEST' ELSE 'INDIVIDUAL_TEST_' || route_key END AS dataset
    FROM typed
),
windowed AS (
    SELECT reason,
        time_bucket(INTERVAL 5 MINUTE, emitted_ts, 'UTC') - to_minutes(unnest([0, 5, 10]))
            AS window_start
    FROM judged
)
SELECT window_start,
    count(*) AS row_count,
    count(*) FILTER (reason = 'unknown_tag') AS unknown_tag,
    count(*) FILTER (reason = 'bad_key') AS bad_key,
    count(*) FILTER (reason = 'bad_id') AS bad_id,
    count(reason) / count(*) AS reject_rate
FROM windowed
GROUP BY window_start
HAVING count(*) >= 10 AND 5 * count(reason) > count(*)
