WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
),
tagged AS (
    SELECT r.record_id, r.url, string_agg(n.code, '' ORDER BY n.position) AS codes,
           sum(1::BIGINT << n.position)::BIGINT AS mask
    FROM (SELECT DISTINCT record_id, target_uri AS url, body FROM wet_records WHERE warc_type = 'conversion') r
    JOIN names n ON contains(r.body, n.full_name)
    GROUP BY r.record_id, r.url
)
SELECT record_id, url, codes, mask FROM tagged
