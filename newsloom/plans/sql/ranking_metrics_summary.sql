-- The mean and spread of each ranker's metrics.
-- uses: ranking_metrics_per_list
SELECT ranker, count(*) AS users, round(avg(COLUMNS('ndcg|mrr|precision|recall')), 9),
       round(stddev_pop(COLUMNS('(ndcg|mrr|precision|recall).*')), 9) AS "\0_std"
FROM ranking_metrics_per_list GROUP BY ranker
