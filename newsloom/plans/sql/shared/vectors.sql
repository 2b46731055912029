-- The last good vector of every id in an embedding file.
-- uses: vector_lines
WITH split AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t]+') AS tokens FROM vector_lines
), numeric AS (
    SELECT line_no, tokens[1] AS id, list_transform(tokens[2:], lambda x: try_cast(x AS DOUBLE)) AS vector
    FROM split
    WHERE len(tokens) > 1 AND len(tokens) - 1 = len(list_filter(tokens[2:], lambda x:
        regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE))))
)
SELECT id, len(vector)::INTEGER AS dim, vector
FROM numeric
WHERE len(vector) = (SELECT arg_min(len(vector), line_no) FROM numeric)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
