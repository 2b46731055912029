-- The content recommenders by the number of known articles in the history.
-- uses: content_metrics
SELECT model, CASE
    WHEN known IS NULL THEN '0' WHEN known < 3 THEN '1-2' WHEN known < 10 THEN '3-9' WHEN known < 50 THEN '10-49'
    ELSE '50+'
END AS band, count(*) AS users, count(*) FILTER (served) AS served, avg(ndcg_10) AS ndcg_10, avg(mrr) AS mrr
FROM content_metrics LEFT JOIN (SELECT impression_id, count(*) AS known FROM reads GROUP BY ALL) USING (impression_id)
GROUP BY ALL
