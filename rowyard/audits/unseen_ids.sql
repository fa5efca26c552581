-- The ids of wide rows that the shared table does not hold.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_fields['id'], '-?[0-9]+')
            THEN try_cast(row_fields['id'] AS BIGINT) END AS id
    FROM keyed_rows
)
SELECT id, count(*) AS row_count, min(emitted_ts) AS first_seen
FROM typed ANTI JOIN stored_wide USING (id)
WHERE tag = 'wide' AND id IS NOT NULL
GROUP BY id
