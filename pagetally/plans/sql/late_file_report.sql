WITH manifest AS (
    SELECT crawl AS period, line_no AS file_seq, path AS line, p AS path,
           's3a://open-crawl.example/' || p AS uri,
           regexp_extract(p, '^.*/segments/(.+)/wet/.*$', 1) AS seg,
           regexp_extract(p, '^.*wet/CC-MAIN-(.+)-ip.*$', 1) AS stamp
    FROM (SELECT *, regexp_replace(path, '[ \r]+$', '') AS p FROM wet_paths)
),
valid AS (
    SELECT period, file_seq, path, uri, seg || stamp AS file_id FROM manifest WHERE seg <> '' AND stamp <> ''
),
arrivals AS (
    SELECT v.period AS crawl, v.file_seq AS line_no, min(r.landed_at) AS landed_at
    FROM valid v JOIN wet_records r ON r.file_path = v.uri GROUP BY v.period, v.file_seq
)

SELECT a.crawl, a.line_no, a.landed_at, count(*)::BIGINT AS overtaken_by
FROM arrivals a JOIN arrivals b ON b.crawl = a.crawl AND b.line_no > a.line_no AND b.landed_at < a.landed_at
GROUP BY a.crawl, a.line_no, a.landed_at
