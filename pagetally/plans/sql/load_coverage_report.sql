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
committed AS (
    SELECT * FROM load_log WHERE status = 'committed'
),
covered AS (
    SELECT v.period, v.file_seq,
           EXISTS (SELECT 1 FROM committed c WHERE c.crawl = v.period AND c.first_line <= v.file_seq
                   AND v.file_seq < c.end_line) AS done
    FROM valid v
)

SELECT w.crawl,
       (SELECT count(*) FROM covered c WHERE c.period = w.crawl)::BIGINT AS listings,
       (SELECT count(*) FROM covered c WHERE c.period = w.crawl AND done)::BIGINT AS done,
       (SELECT count(*) FROM covered c WHERE c.period = w.crawl AND NOT done)::BIGINT AS pending,
       (SELECT count(*) FROM load_log l WHERE l.crawl = w.crawl AND status = 'committed')::BIGINT AS committed,
       (SELECT count(*) FROM load_log l WHERE l.crawl = w.crawl AND status = 'failed')::BIGINT AS failed,
       (SELECT count(*) FROM load_log l WHERE l.crawl = w.crawl AND status = 'running')::BIGINT AS running,
       (SELECT count(*) FROM committed a JOIN committed b ON a.crawl = b.crawl AND a.load_id < b.load_id
          AND a.first_line < b.end_line AND b.first_line < a.end_line
          AND a.first_line < a.end_line AND b.first_line < b.end_line
        WHERE a.crawl = w.crawl)::BIGINT AS overlaps
FROM (SELECT DISTINCT crawl FROM wet_paths) w
