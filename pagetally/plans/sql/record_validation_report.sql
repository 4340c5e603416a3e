WITH per_record AS (
    SELECT file_path, record_id, count(*) AS rows, bool_or(warc_type = 'conversion') AS conv,
           bool_or(warc_type = 'conversion' AND strlen(body) <> content_length) AS incomplete,
           bool_or(body = '') AS empty, bool_or(warc_date IS NULL) AS no_date
    FROM wet_records GROUP BY file_path, record_id
),
listed AS (SELECT DISTINCT 's3a://open-crawl.example/' || regexp_replace(path, '[ \r]+$', '') AS file_path FROM wet_paths)
SELECT p.file_path, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE conv)::BIGINT AS conversions,
       count(*) FILTER (WHERE incomplete)::BIGINT AS incomplete,
       count(*) FILTER (WHERE empty)::BIGINT AS empty_bodies,
       count(*) FILTER (WHERE no_date)::BIGINT AS null_dates,
       bool_or(l.file_path IS NOT NULL) AS listed
FROM per_record p LEFT JOIN listed l ON l.file_path = p.file_path
GROUP BY p.file_path
