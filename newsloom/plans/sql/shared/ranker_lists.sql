-- The outside lists whose user has a request.
-- uses: requests
SELECT ranker AS model, impression_id, user_id, clicks,
       list_transform(coalesce(entries, []), lambda entry: entry.news_id) AS ids
FROM ranked_lists JOIN requests USING (user_id)
