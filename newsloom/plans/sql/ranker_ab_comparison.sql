-- The paired difference in NDCG@10 of every two rankers.
-- uses: ranking_metrics_per_list
SELECT ranker_a, ranker_b, count(*) AS users, count(*) FILTER (d > 0) AS wins, count(*) FILTER (d < 0) AS losses,
       count(*) FILTER (d = 0) AS ties, round(avg(d), 12) AS mean_diff,
       round(stddev_samp(d) / sqrt(count(*)), 12) AS std_error
FROM (
    SELECT a.ranker AS ranker_a, b.ranker AS ranker_b, round(a.ndcg_10 - b.ndcg_10, 9) AS d
    FROM ranking_metrics_per_list a JOIN ranking_metrics_per_list b ON a.user_id = b.user_id AND a.ranker < b.ranker
)
GROUP BY ALL
