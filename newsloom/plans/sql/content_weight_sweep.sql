-- The content blend under every weight setting.
-- uses: blends=configured_blends, models=configured_blends, scores=blend_scores, lists=model_lists, list_metrics
SELECT model AS config_name, count(*) AS users, avg(COLUMNS('ndcg|mrr|precision|recall'))
FROM list_metrics GROUP BY model
