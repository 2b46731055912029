-- The size and sparsity of the hashed text model.
-- uses: text_cells
SELECT (SELECT count(*) FROM catalogue) AS articles, 5000 AS buckets, count(*) AS stored_cells,
       count(*) FILTER (weight > 0) AS nonzero_cells,
       (SELECT count(*) FROM catalogue) - count(DISTINCT news_id) FILTER (weight > 0) AS zero_vectors,
       1 - count(*) / nullif((SELECT count(*) FROM catalogue) * 5000, 0) AS sparsity
FROM text_cells
