-- The entries of outside lists that have a usable score and were offered to their user.
-- uses: requests
SELECT ranker AS model, entry.score, labels[list_position(candidates, entry.news_id)] AS label
FROM (SELECT ranker, user_id, unnest(entries) AS entry FROM ranked_lists) JOIN requests USING (user_id)
WHERE isfinite(entry.score) AND list_contains(candidates, entry.news_id)
