WITH kept AS (
    SELECT crawl, load_id FROM (
        SELECT crawl, load_id, row_number() OVER (PARTITION BY crawl, url
                                                  ORDER BY file_seq DESC, codes DESC, load_id DESC) AS rn
        FROM crawl_index WHERE load_id IN (SELECT load_id FROM crawl_loads WHERE status = 'committed'))
    WHERE rn = 1
),
loads AS (SELECT crawl, load_id FROM crawl_index UNION SELECT crawl, load_id FROM crawl_loads),
counts AS (
    SELECT crawl, load_id,
           (SELECT any_value(status) FROM crawl_loads l WHERE l.load_id = s.load_id) AS status,
           (SELECT count(*) FROM crawl_index i WHERE i.crawl = s.crawl AND i.load_id = s.load_id) AS written,
           (SELECT count(*) FROM kept k WHERE k.crawl = s.crawl AND k.load_id = s.load_id) AS kept
    FROM loads s
)
SELECT crawl, load_id, status, written, kept,
       CASE WHEN status = 'committed' THEN written - kept ELSE 0 END AS replaced,
       CASE WHEN status = 'committed' THEN 0 ELSE written END AS leftover
FROM counts
