-- The text recommender at three sizes of the hash space.
-- uses: bucket_counts=swept_bucket_counts, scores=text_scores, models=size_models, lists=model_lists, list_metrics
SELECT buckets, used_buckets, stored_cells, ndcg_10, mrr
FROM (
    SELECT buckets, count(DISTINCT term)::INTEGER AS used_buckets, count(term) AS stored_cells
    FROM bucket_counts LEFT JOIN token_counts USING (buckets) GROUP BY ALL
) LEFT JOIN (
    SELECT model::INTEGER AS buckets, avg(ndcg_10) AS ndcg_10, avg(mrr) AS mrr FROM list_metrics GROUP BY ALL
) USING (buckets)
