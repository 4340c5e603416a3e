WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
),
cells AS (
    SELECT DISTINCT crawl, row_key, written_at, value FROM index_cells WHERE family = 'cc' AND qualifier = 'candidate'
)

SELECT c.crawl, c.row_key, c.written_at, c.value,
       coalesce((SELECT sum(1::BIGINT << n.position) FROM names n WHERE contains(c.value, n.code)), 0)::BIGINT AS mask,
       coalesce((SELECT list(n.full_name ORDER BY n.position) FROM names n WHERE contains(c.value, n.code)), []::VARCHAR[]) AS names
FROM cells c
