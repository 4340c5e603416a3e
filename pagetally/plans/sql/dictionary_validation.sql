WITH resolved AS (
    SELECT list_name, position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names
),
verdicts AS (
    SELECT list_name,
           count(*) <= 63
           AND count(DISTINCT position) = count(*)
           AND count(DISTINCT code) = count(*)
           AND bool_and(code IS NOT NULL AND length(code) = 1)
           AND bool_and(length(full_name) > 0)
           AND bool_and(position >= 0 AND position < 63) AS valid
    FROM resolved GROUP BY list_name
)
SELECT r.list_name, r.position::INTEGER AS position, r.full_name, r.code, r.short_name, v.valid
FROM resolved r JOIN verdicts v ON v.list_name = r.list_name
