-- Every impression judged under the knowledge-aware recommender.
-- uses: requests=log_requests, lists=impression_lists, list_metrics, examples=impression_examples, pooled_auc
SELECT impression_id, user_id, coalesce(examples, 0)::INTEGER AS scored, ndcg_10, mrr, auc
FROM list_metrics LEFT JOIN pooled_auc ON pooled_auc.model = impression_id
