-- The text recommender's list of every user with candidates.
-- uses: recommend_by_text
SELECT user_id, coalesce(entries, []) AS recommendations
FROM requests
LEFT JOIN (
    SELECT user_id, list({'news_id': news_id, 'score': score} ORDER BY rank) AS entries
    FROM recommend_by_text GROUP BY ALL
) USING (user_id)
WHERE len(candidates) > 0
