-- The scoreboard of the outside rankers.
-- uses: ranking_metrics_per_list, coverage_and_diversity
SELECT ranker, count(*) AS lists, count(mrr) AS judged, avg(ndcg_10) AS ndcg_10, avg(mrr) AS mrr,
       any_value(recommended) AS recommended
FROM ranked_lists LEFT JOIN ranking_metrics_per_list USING (ranker, user_id) JOIN coverage_and_diversity USING (ranker)
GROUP BY ranker
