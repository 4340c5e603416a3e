SELECT row_number() OVER (ORDER BY row_key)::BIGINT AS rank, row_key AS url FROM (
    SELECT DISTINCT row_key FROM index_cells WHERE family = 'cc' AND qualifier = 'Marta Quell')
