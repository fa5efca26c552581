-- The narrow rows of each legal key, and that key's table.
SELECT route_key AS destination,
    'INDIVIDUAL_TEST_' || route_key AS dataset,
    'gps_test' AS table_name,
    count(*) AS row_count
FROM keyed_rows
WHERE tag = 'narrow' AND regexp_full_match(route_key, '[1-9]|10')
GROUP BY route_key
