WITH names AS (
    SELECT position, full_name, short_name, coalesce(code, substr(full_name, 1, 1)) AS code
    FROM watch_names WHERE list_name = 'default'
),
combos AS (
    SELECT row_number() OVER (ORDER BY len(places), places)::INT AS ordinal, *
    FROM (
        SELECT list(position ORDER BY position) AS places, list(code) AS codes,
            CASE WHEN count(*) = 1 THEN max(full_name) ELSE string_agg(short_name, '-' ORDER BY position) END AS label
        FROM range(1, (SELECT 1 << count(*) FROM names)) AS subsets(subset), names
        WHERE (subset >> position) & 1 = 1
        GROUP BY subset
    )
),
committed AS (SELECT load_id, crawl FROM crawl_loads WHERE status = 'committed'),
entries AS (
    SELECT crawl, url, arg_max(codes, (file_seq, codes)) AS codes
    FROM crawl_index WHERE load_id IN (SELECT load_id FROM committed)
    GROUP BY crawl, url
),
counts AS (
    SELECT p.crawl AS period, ordinal, label, count(url) AS count,
        coalesce(list(url ORDER BY url) FILTER (url IS NOT NULL), []::VARCHAR[])[1:100] AS urls
    FROM (SELECT DISTINCT crawl FROM committed) p
    CROSS JOIN combos c
    LEFT JOIN entries e ON e.crawl = p.crawl
        AND len(list_filter(c.codes, lambda x: NOT contains(e.codes, x))) = 0
    GROUP BY p.crawl, ordinal, label
)
SELECT period, ordinal, label, count, count / nullif(max(count) OVER (), 0) AS ratio, urls FROM counts
