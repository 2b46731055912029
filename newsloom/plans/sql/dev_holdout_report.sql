-- The content recommenders and their blend on the dev split.
-- uses: log=dev_log, catalogue=extended_catalogue
-- uses: scores=holdout_scores, models=holdout_models, lists=model_lists, list_metrics
SELECT model, count(*) AS users, count(*) FILTER (served) AS served, avg(COLUMNS('ndcg|mrr|precision|recall'))
FROM list_metrics GROUP BY model
