-- The metrics of every request under the three content recommenders.
-- uses: scores=content_scores, models=content_models, lists=model_lists, list_metrics
SELECT * FROM list_metrics
