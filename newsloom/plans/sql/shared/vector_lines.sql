-- The embedding file to read.
SELECT * FROM entity_vec_lines
