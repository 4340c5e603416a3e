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
decoded AS (
    SELECT v.*, coalesce((SELECT sum(1::BIGINT << n.position) FROM names n WHERE contains(v.value, n.code)), 0)::BIGINT AS mask
    FROM visible v
),
combos AS (
    SELECT ordinal::INTEGER AS ordinal, combo, size, label FROM (
        SELECT c.combo, count(*) AS size,
               CASE WHEN count(*) = 1 THEN min(n.full_name)
                    ELSE string_agg(n.short_name, '-' ORDER BY n.position) END AS label,
               row_number() OVER (ORDER BY count(*), list(n.position ORDER BY n.position)) AS ordinal
        FROM (SELECT range AS combo FROM range(1, 1 << 16)
              WHERE range < (SELECT 1 << count(*) FROM names)) c
        JOIN names n ON (c.combo >> n.position) & 1 = 1
        GROUP BY c.combo)
),
crawls AS (SELECT DISTINCT crawl FROM index_cells WHERE family = 'cc' AND qualifier = 'candidate')

SELECT k.crawl, c.ordinal, c.label, count(d.row_key)::BIGINT AS count
FROM crawls k CROSS JOIN combos c
LEFT JOIN decoded d ON d.crawl = k.crawl AND (d.mask & c.combo) = c.combo
GROUP BY k.crawl, c.ordinal, c.label
