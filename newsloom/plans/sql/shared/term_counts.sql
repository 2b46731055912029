-- How often each word and word pair occurs in each article.
-- uses: catalogue, stop_list
WITH kept AS (
    SELECT news_id, list_filter(
        regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(abstract, '')), '[\pL\pN_]{2,}'),
        lambda word: NOT list_contains(stops, word)
    ) AS words
    FROM catalogue, stop_list
), terms AS (
    SELECT news_id, unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) AS term
    FROM kept
)
SELECT news_id, term, count(*)::INTEGER AS tf FROM terms GROUP BY ALL
