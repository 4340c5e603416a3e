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

SELECT crawl, line_no, line, reason FROM (
    SELECT m.period AS crawl, m.file_seq AS line_no, m.line,
           CASE WHEN m.path = '' THEN 'empty'
                WHEN NOT (m.seg <> '' AND m.stamp <> '') THEN 'unparsed'
                WHEN EXISTS (SELECT 1 FROM manifest o WHERE o.period = m.period AND o.path = m.path
                             AND o.file_seq < m.file_seq) THEN 'repeated' END AS reason
    FROM manifest m)
WHERE reason IS NOT NULL
