WITH clean AS (
    SELECT sheet, line_no, regexp_replace(line, '\r$', '') AS line FROM count_sheets
),
lines AS (SELECT * FROM clean WHERE line <> ''),
rows AS (
    SELECT sheet, line_no,
           regexp_replace(split_part(line, ',', 1), '^"(.*)"$', '\1') AS label,
           CASE WHEN trim(cnt, ' ') = '' THEN 0
                WHEN regexp_matches(trim(cnt, ' '), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(cnt, ' ') AS BIGINT) END AS count
    FROM (SELECT *, CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS cnt
          FROM lines WHERE line_no <> 0)
)

SELECT line_no::INTEGER AS line_no, label, count,
       CASE WHEN count IS NOT NULL AND max(count) OVER () <> 0 THEN count / max(count) OVER () END AS ratio
FROM rows WHERE sheet = 'nov2015.csv'
