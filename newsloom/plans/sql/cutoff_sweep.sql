-- Each ranker's mean metrics at every cutoff.
-- uses: lists=ranker_lists, metrics_at_k
SELECT model AS ranker, k::INTEGER AS k, count(*) AS users,
       avg(ndcg_k) AS ndcg_at_k, avg(precision_k) AS precision_at_k, avg(recall_k) AS recall_at_k
FROM metrics_at_k GROUP BY ALL
