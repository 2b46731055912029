-- The tokens of the hashed text model.
-- uses: catalogue, stop_list
WITH spaced AS (
    SELECT news_id, regexp_replace(
        regexp_replace(lower(concat_ws(' ', title, abstract)), 'http[^ \t\n\v\f\r]+', '', 'g'), '[^a-z0-9]', ' ', 'g'
    ) AS text
    FROM catalogue
)
SELECT news_id, list_filter(
    CASE WHEN regexp_full_match(text, ' +') THEN [] ELSE string_split(rtrim(text, ' '), ' ') END,
    lambda token: NOT list_contains(stops, token)
) AS tokens
FROM spaced, stop_list
