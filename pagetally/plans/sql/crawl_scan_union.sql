WITH manifest AS (
    SELECT crawl AS period, line_no AS file_seq, path AS line, p AS path,
           's3a://open-crawl.example/' || p AS uri,
           regexp_extract(p, '^.*/segments/(.+)/wet/.*$', 1) AS seg,
           regexp_extract(p, '^.*wet/CC-MAIN-(.+)-ip.*$', 1) AS stamp
    FROM (SELECT *, regexp_replace(path, '[ \r]+$', '') AS p FROM wet_paths)
),
valid AS (
    SELECT period, file_seq, path, uri, seg || stamp AS file_id FROM manifest WHERE seg <> '' AND stamp <> ''
)

SELECT v.period, v.file_seq, v.file_id, r.record_id, r.record_no
FROM wet_records r JOIN valid v ON r.file_path = v.uri
