WITH names AS (
    SELECT position, full_name, coalesce(code, substr(full_name, 1, 1)) AS code, short_name
    FROM watch_names WHERE list_name = 'default'
),
cells AS (
    SELECT DISTINCT crawl, row_key, family, qualifier, value, written_at FROM index_cells
)

SELECT * FROM (
    SELECT c.*,
        CASE WHEN c.family <> 'cc' THEN 'family'
             WHEN c.qualifier <> 'candidate' AND c.qualifier NOT IN (SELECT full_name FROM names) THEN 'qualifier'
             WHEN c.qualifier = 'candidate' AND c.value IS NULL THEN 'null_codes'
             WHEN c.qualifier = 'candidate' AND (
                  EXISTS (SELECT 1 FROM unnest(string_split(c.value, '')) s(ch)
                          WHERE ch <> '' AND ch NOT IN (SELECT code FROM names))
                  OR EXISTS (SELECT 1 FROM names n WHERE length(c.value) - length(replace(c.value, n.code, '')) >= 2))
                  THEN 'bad_codes'
             WHEN regexp_matches(c.row_key, '[ \t\r\n]$') THEN 'key' END AS reason
    FROM cells c)
WHERE reason IS NOT NULL
