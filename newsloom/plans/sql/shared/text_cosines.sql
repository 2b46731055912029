-- The cosine of every two different articles' text vectors.
-- uses: text_cells
WITH units AS (
    SELECT news_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY news_id)) AS weight
    FROM text_cells WHERE weight > 0
), products AS (
    SELECT a.news_id, b.news_id AS similar_id, sum(a.weight * b.weight) AS product
    FROM units a JOIN units b USING (term) GROUP BY ALL
)
SELECT news_id, similar_id, round(coalesce(product, 0), 9) AS score
FROM (SELECT a.news_id, b.news_id AS similar_id FROM catalogue a JOIN catalogue b ON a.news_id <> b.news_id)
LEFT JOIN products USING (news_id, similar_id)
