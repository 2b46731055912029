-- The list of every request under each of "models", which the statement has to name.
-- uses: top_ten, requests
SELECT model, impression_id, user_id, clicks, coalesce(ids, []) AS ids
FROM (SELECT * FROM requests, models)
LEFT JOIN (SELECT model, impression_id, list(news_id ORDER BY rank) AS ids FROM top_ten GROUP BY ALL)
    USING (model, impression_id)
