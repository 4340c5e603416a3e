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
idx AS (
    SELECT period, url, codes, mask, file_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY period, url ORDER BY file_seq DESC, codes DESC) AS rn
        FROM hits) WHERE rn = 1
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
periods AS (SELECT DISTINCT period FROM valid),
counts AS (
    SELECT p.period, c.ordinal, c.label, count(i.url)::BIGINT AS count
    FROM periods p CROSS JOIN combos c
    LEFT JOIN idx i ON i.period = p.period AND (i.mask & c.combo) = c.combo
    GROUP BY p.period, c.ordinal, c.label
),
totals AS (SELECT period, count(*) AS pages FROM idx GROUP BY period),
pairs AS (
    SELECT c.ordinal, c.combo, c.label,
           (SELECT o.ordinal FROM combos o WHERE o.combo = c.combo & -c.combo) AS first_ordinal,
           (SELECT o.ordinal FROM combos o WHERE o.combo = c.combo - (c.combo & -c.combo)) AS second_ordinal
    FROM combos c WHERE c.size = 2
)
SELECT p.period, (x.ordinal - (SELECT count(*) FROM names))::INTEGER AS ordinal, x.label,
       b.count AS both, f.count AS first, s.count AS second, coalesce(t.pages, 0)::BIGINT AS pages,
       CASE WHEN f.count * s.count <> 0 THEN b.count * coalesce(t.pages, 0) / (f.count * s.count) END AS lift
FROM periods p CROSS JOIN pairs x
JOIN counts b ON b.period = p.period AND b.ordinal = x.ordinal
JOIN counts f ON f.period = p.period AND f.ordinal = x.first_ordinal
JOIN counts s ON s.period = p.period AND s.ordinal = x.second_ordinal
LEFT JOIN totals t ON t.period = p.period
