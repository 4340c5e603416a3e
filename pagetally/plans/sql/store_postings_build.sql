WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
),
visible AS (
    SELECT crawl, row_key, value, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl, row_key
                                     ORDER BY written_at DESC, value DESC NULLS LAST) AS rn
        FROM index_cells WHERE family = 'cc' AND qualifier = 'candidate') WHERE rn = 1
)

SELECT v.crawl, v.row_key, n.full_name AS entity FROM visible v JOIN names n ON contains(v.value, n.code)
