-- Each id's newest row, stored or streamed.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_fields['id'], '-?[0-9]+')
            THEN try_cast(row_fields['id'] AS BIGINT) END AS id
    FROM keyed_rows
),
stored AS (
    SELECT DISTINCT ON (id) id, name, extra_field, committed_ts AS updated_ts, 'stored' AS origin
    FROM stored_wide
    WHERE id IS NOT NULL
    ORDER BY id, committed_ts DESC, flush_id DESC, name DESC NULLS LAST, extra_field DESC NULLS LAST
),
updates AS (
    SELECT DISTINCT ON (id) id, row_fields['name'], row_fields['extra_field'], emitted_ts, 'stream'
    FROM typed
    WHERE tag = 'wide' AND id IS NOT NULL
    ORDER BY id, emitted_ts DESC, row_id DESC
)
SELECT * FROM stored AS s ANTI JOIN updates AS u ON u.id = s.id AND u.emitted_ts >= s.updated_ts
UNION ALL
SELECT * FROM updates AS u ANTI JOIN stored AS s ON u.id = s.id AND u.emitted_ts < s.updated_ts
