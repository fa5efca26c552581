-- Each key's share of each output, with the chi-square test.
WITH legal AS (
    SELECT tag, route_key FROM keyed_rows
    WHERE tag IN ('wide', 'narrow') AND regexp_full_match(route_key, '[1-9]|10')
),
totals AS (SELECT tag, count(*) AS n FROM legal GROUP BY tag),
all_keys AS (SELECT tag, n, unnest(range(1, 11))::VARCHAR AS route_key FROM totals),
counts AS (
    SELECT tag, route_key, n, count(legal.tag) AS row_count
    FROM all_keys LEFT JOIN legal USING (tag, route_key)
    GROUP BY ALL
)
SELECT tag,
    route_key,
    row_count,
    row_count / n AS row_share,
    sum(pow(row_count - n / 10, 2) / (n / 10)) OVER (PARTITION BY tag) AS chi_square,
    chi_square > 27.877 AS uneven
FROM counts
