-- The knowledge-aware top ten of every request.
-- uses: entity_scores
SELECT 'Knowledge-Aware' AS model, impression_id, user_id, clicks, coalesce(ids[:10], []) AS ids
FROM requests
LEFT JOIN (SELECT impression_id, list(news_id ORDER BY knowledge DESC, pos) AS ids FROM entity_scores GROUP BY ALL)
    USING (impression_id)
