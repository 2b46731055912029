-- The relation embedding file.
SELECT * FROM relation_vec_lines
