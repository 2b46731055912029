-- Every distinct log row as a request.
-- uses: parsed_log
WITH offered AS (
    SELECT DISTINCT *, list_transform(tokens, lambda token: left(token, -2)) AS candidates FROM parsed_log
), labelled AS (
    SELECT *, list_transform(
        candidates, lambda id: right(tokens[-list_position(list_reverse(candidates), id)], 1)::INTEGER
    ) AS labels
    FROM offered
)
SELECT *, list_distinct(list_filter(candidates, lambda id, i: labels[i] = 1)) AS clicks FROM labelled
