-- The last well-formed line of every article in a delivered catalogue.
SELECT fields[1] AS news_id, nullif(fields[2], '') AS category, nullif(fields[3], '') AS subcategory,
       nullif(fields[4], '') AS title, nullif(fields[5], '') AS abstract, nullif(fields[6], '') AS url,
       nullif(fields[7], '') AS title_entities, nullif(fields[8], '') AS abstract_entities, line_no
FROM (SELECT line_no, string_split(line, chr(9)) AS fields FROM news_lines)
WHERE len(fields) = 8 AND fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_no DESC) = 1
