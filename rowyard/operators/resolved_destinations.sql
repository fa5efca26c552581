-- Each keyed row's destination and table, or why it has none.
WITH keyed AS (
    SELECT row_id, tag, CASE WHEN regexp_full_match(route_key, '[1-9]|10') THEN route_key END AS key
    FROM keyed_rows
)
SELECT row_id,
    key AS destination,
    'a' || key AS prefixed_destination,
    'ALL_TEST' AS dataset,
    'gps_test' AS table_name,
    NULL AS reason
FROM keyed WHERE tag = 'wide'
UNION ALL
SELECT row_id, key, 'i' || key, 'INDIVIDUAL_TEST_' || key, 'gps_test', NULL
FROM keyed WHERE tag = 'narrow' AND key IS NOT NULL
UNION ALL
SELECT row_id, NULL, NULL, NULL, NULL, 'bad_key' FROM keyed WHERE tag = 'narrow' AND key IS NULL
UNION ALL
SELECT row_id, NULL, NULL, NULL, NULL, 'unknown_tag' FROM keyed WHERE tag NOT IN ('wide', 'narrow')
