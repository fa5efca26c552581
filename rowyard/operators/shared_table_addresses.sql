-- The wide rows of each destination id, all bound for the shared table.
SELECT CASE WHEN regexp_full_match(route_key, '[1-9]|10') THEN route_key END AS destination,
    'ALL_TEST' AS dataset,
    'gps_test' AS table_name,
    count(*) AS row_count
FROM keyed_rows
WHERE tag = 'wide'
GROUP BY destination
