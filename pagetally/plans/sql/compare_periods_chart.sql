WITH clean AS (
    SELECT sheet, line_no, regexp_replace(line, '\r$', '') AS line FROM count_sheets
),
lines AS (SELECT * FROM clean WHERE line <> ''),
fields AS (
    SELECT sheet, line_no, list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS f
    FROM lines
),
headers AS (
    SELECT sheet, f AS header, list_position(f, 'Candidate') AS label_at
    FROM fields WHERE line_no = 0 AND list_contains(f, 'Candidate') AND len(f) > 2
),
cells AS (
    SELECT d.sheet, d.line_no, d.f[h.label_at] AS label, s.series, s.pos, d.f
    FROM fields d JOIN headers h ON h.sheet = d.sheet
    CROSS JOIN LATERAL (SELECT unnest(h.header) AS series, generate_subscripts(h.header, 1) AS pos) s
    WHERE d.line_no <> 0 AND s.series NOT IN ('Candidate', 'value')
),
unpivoted AS (
    SELECT sheet, line_no::INTEGER AS line_no, label, series,
           coalesce(CASE WHEN regexp_matches(trim(f[pos], ' '), '^[+-]?[0-9]{1,18}$')
                         THEN CAST(trim(f[pos], ' ') AS BIGINT) END, 0)::BIGINT AS count
    FROM cells
)

SELECT line_no, label, series, count,
       CASE WHEN max(count) OVER () <> 0 THEN count / max(count) OVER () END AS ratio
FROM unpivoted WHERE sheet = 'compare.csv'
