WITH terms AS (
    SELECT * FROM (VALUES (0, 'that'), (1, 'with'), (2, 'from'), (3, 'of the')) t(position, term)
),
combos AS (
    SELECT ordinal::INTEGER AS ordinal, combo, label FROM (
        SELECT c.range AS combo, string_agg(t.term, '-' ORDER BY t.position) AS label,
               row_number() OVER (ORDER BY count(*), list(t.position ORDER BY t.position)) AS ordinal
        FROM range(1, 16) c JOIN terms t ON (c.range >> t.position) & 1 = 1
        GROUP BY c.range)
),
masks AS (
    SELECT coalesce(sum(CASE WHEN contains(d.text, t.term) THEN 1 << t.position ELSE 0 END), 0) AS mask
    FROM documents d CROSS JOIN terms t GROUP BY d.doc_id
)
SELECT c.ordinal, c.label, count(m.mask)::BIGINT AS count
FROM combos c LEFT JOIN masks m ON (m.mask & c.combo) = c.combo
GROUP BY c.ordinal, c.label
