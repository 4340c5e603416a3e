WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
)

SELECT k.crawl, n.full_name,
       (SELECT count(DISTINCT row_key) FROM index_cells c
        WHERE c.crawl = k.crawl AND c.family = 'cc' AND c.qualifier = n.full_name)::BIGINT AS pages
FROM (SELECT DISTINCT crawl FROM index_cells) k CROSS JOIN names n
