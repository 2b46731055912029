-- Titles and abstracts without links and special characters.
-- uses: catalogue
SELECT news_id, cleaned[1] AS title_clean, cleaned[2] AS abstract_clean
FROM (
    SELECT news_id, list_transform([title, abstract], lambda text: lower(trim(regexp_replace(regexp_replace(
        regexp_replace(regexp_replace(coalesce(text, ''), '[\t-\r\x{85}\pZ]', ' ', 'g'), 'http[^ ]+', '', 'g'),
        '[^a-zA-Z0-9 .,!?]', '', 'g'), ' +', ' ', 'g')))) AS cleaned
    FROM catalogue
)
