-- The three content scores of every distinct offer, rescaled within its request.
-- uses: text_scores, entity_scores
WITH distinct_offers AS (
    SELECT impression_id, user_id, news_id, min(pos) AS pos, max(score) AS t, max(entity) AS e, max(knowledge) AS k
    FROM text_scores JOIN entity_scores USING (impression_id, user_id, pos, news_id) GROUP BY ALL
)
SELECT impression_id, user_id, news_id, pos,
       coalesce((t - min(t) OVER request) / nullif(max(t) OVER request - min(t) OVER request, 0), 1) AS tfidf,
       coalesce((e - min(e) OVER request) / nullif(max(e) OVER request - min(e) OVER request, 0), 1) AS entity,
       coalesce((k - min(k) OVER request) / nullif(max(k) OVER request - min(k) OVER request, 0), 1) AS knowledge
FROM distinct_offers
WINDOW request AS (PARTITION BY impression_id)
