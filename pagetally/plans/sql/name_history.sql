WITH names AS (
    SELECT DISTINCT full_name, coalesce(code, substr(full_name, 1, 1)) AS code
    FROM watch_names WHERE list_name = 'default'
),
versions AS (
    SELECT crawl, row_key, written_at, max(value) AS value,
           row_number() OVER (PARTITION BY crawl, row_key ORDER BY written_at) AS number
    FROM index_cells WHERE family = 'cc' AND qualifier = 'candidate'
    GROUP BY crawl, row_key, written_at
),
held AS (
    SELECT v.*, full_name,
           number - row_number() OVER (PARTITION BY crawl, row_key, full_name ORDER BY number) AS run
    FROM versions v JOIN names ON contains(value, code)
),
spans AS (
    SELECT crawl, row_key, full_name, min(written_at) AS valid_from, max(number) AS last, count(*) AS versions
    FROM held GROUP BY crawl, row_key, full_name, run
)
SELECT s.crawl, s.row_key, s.full_name, s.valid_from, v.written_at AS valid_to, s.versions
FROM spans s LEFT JOIN versions v ON v.crawl = s.crawl AND v.row_key = s.row_key AND v.number = s.last + 1
