-- The seven reported metrics of every list.
-- uses: metrics_at_k
SELECT model, impression_id, user_id, a.served, a.ndcg_k AS ndcg_5, b.ndcg_k AS ndcg_10, a.mrr,
       a.precision_k AS precision_5, b.precision_k AS precision_10, a.recall_k AS recall_5, b.recall_k AS recall_10
FROM metrics_at_k a JOIN metrics_at_k b USING (model, impression_id, user_id)
WHERE a.k = 5 AND b.k = 10
