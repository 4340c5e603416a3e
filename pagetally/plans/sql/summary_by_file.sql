WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
),
manifest AS (
    SELECT crawl AS period, line_no AS file_seq, path AS line, p AS path,
           's3a://open-crawl.example/' || p AS uri,
           regexp_extract(p, '^.*/segments/(.+)/wet/.*$', 1) AS seg,
           regexp_extract(p, '^.*wet/CC-MAIN-(.+)-ip.*$', 1) AS stamp
    FROM (SELECT *, regexp_replace(path, '[ \r]+$', '') AS p FROM wet_paths)
),
valid AS (
    SELECT period, file_seq, path, uri, seg || stamp AS file_id FROM manifest WHERE seg <> '' AND stamp <> ''
),
pages AS (
    SELECT DISTINCT v.period, v.file_seq, r.record_id, r.file_path, r.target_uri AS url, r.body
    FROM wet_records r JOIN valid v ON r.file_path = v.uri
    WHERE r.warc_type = 'conversion' AND r.target_uri IS NOT NULL AND strlen(r.body) = r.content_length
),
hits AS (
    SELECT p.period, p.file_seq, p.record_id, p.file_path, p.url,
           string_agg(n.code, '' ORDER BY n.position) AS codes,
           sum(1::BIGINT << n.position)::BIGINT AS mask
    FROM pages p JOIN names n ON contains(p.body, n.full_name)
    GROUP BY ALL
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
per_file AS (
    SELECT period, file_seq, url, max(mask) AS mask FROM (
        SELECT period, file_seq, url, mask, row_number() OVER (PARTITION BY period, file_seq, url ORDER BY codes DESC) AS rn
        FROM hits) WHERE rn = 1 GROUP BY ALL
)

SELECT v.period, v.file_seq, c.ordinal, c.label, count(f.url)::BIGINT AS count
FROM valid v CROSS JOIN combos c
LEFT JOIN per_file f ON f.period = v.period AND f.file_seq = v.file_seq AND (f.mask & c.combo) = c.combo
GROUP BY v.period, v.file_seq, c.ordinal, c.label
