-- The content recommenders on the users they serve.
-- uses: content_metrics
SELECT model, (SELECT count(*) FROM requests WHERE len(history) > 0 AND len(candidates) > 0) AS eligible,
       count(*) AS users, avg(COLUMNS('ndcg|mrr|precision|recall'))
FROM content_metrics WHERE served GROUP BY model HAVING users >= 10
