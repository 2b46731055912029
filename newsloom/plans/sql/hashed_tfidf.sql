-- The hashed text vectors as cells.
-- uses: text_cells
SELECT news_id, term AS bucket, tf, weight FROM text_cells
