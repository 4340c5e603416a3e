WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
),
visible AS (
    SELECT crawl, row_key, value, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl, row_key
                                     ORDER BY written_at DESC, value DESC NULLS LAST) AS rn
        FROM index_cells WHERE family = 'cc' AND qualifier = 'candidate') WHERE rn = 1
),
keys AS (
    SELECT DISTINCT crawl, row_key FROM index_cells WHERE family = 'cc'
)

SELECT crawl, row_key, full_name, in_codes, in_postings FROM (
    SELECT k.crawl, k.row_key, n.full_name,
           coalesce(contains(v.value, n.code), false) AS in_codes,
           EXISTS (SELECT 1 FROM index_cells c WHERE c.crawl = k.crawl AND c.row_key = k.row_key
                   AND c.family = 'cc' AND c.qualifier = n.full_name) AS in_postings
    FROM keys k CROSS JOIN names n
    LEFT JOIN visible v ON v.crawl = k.crawl AND v.row_key = k.row_key)
WHERE in_codes <> in_postings
