WITH visible AS (
    SELECT crawl, row_key, value, written_at FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl, row_key
                                     ORDER BY written_at DESC, value DESC NULLS LAST) AS rn
        FROM index_cells WHERE family = 'cc' AND qualifier = 'candidate') WHERE rn = 1
)
SELECT crawl, row_key, value, written_at FROM visible
