-- The share of the catalogue that each content recommender reaches, and the variety within its lists.
-- uses: scores=content_scores, top_ten
SELECT model, count(*) AS lists, len(list_distinct(flatten(list(ids)))) AS recommended,
       recommended / (SELECT count(*) FROM catalogue) AS coverage, avg(len(list_distinct(ids)) / len(ids)) AS diversity
FROM (SELECT model, list(news_id) AS ids FROM top_ten GROUP BY model, user_id)
GROUP BY model
