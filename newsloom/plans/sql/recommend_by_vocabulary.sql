-- Each user's ten best candidates by words and word pairs.
-- uses: text_cells=vocabulary_cells, recommend_by_text
SELECT * FROM recommend_by_text
