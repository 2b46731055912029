-- The distinct entities that each article names.
-- uses: catalogue
WITH fields AS (
    SELECT news_id, unnest([title_entities, abstract_entities]) AS field FROM catalogue
), arrays AS (
    SELECT news_id, json_extract(CASE WHEN json_valid(field) THEN field END, '$[*]') AS elements FROM fields
), mentions AS (
    SELECT news_id, unnest(elements) AS mention
    FROM arrays WHERE len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) = len(elements)
)
SELECT DISTINCT news_id, json_extract_string(mention, '$.WikidataId') AS entity_id
FROM mentions WHERE json_type(mention, '$.WikidataId') = 'VARCHAR'
