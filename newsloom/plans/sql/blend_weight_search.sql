-- The path of steepest ascent in NDCG@10 from four, three and three tenths.
-- uses: blends=tenths_blends, models=tenths_blends, scores=blend_scores, lists=model_lists, list_metrics
WITH RECURSIVE quality AS MATERIALIZED (
    SELECT t, e, k, round(coalesce(avg(ndcg_10), 0), 9) AS ndcg_10
    FROM blends LEFT JOIN list_metrics USING (model) GROUP BY ALL
), path AS (
    SELECT 0 AS step_no, * FROM quality WHERE t = 4 AND e = 3
    UNION ALL (
        SELECT step_no + 1, quality.* FROM path, quality
        WHERE abs(quality.t - path.t) + abs(quality.e - path.e) + abs(quality.k - path.k) = 2
            AND quality.ndcg_10 > path.ndcg_10
        ORDER BY quality.ndcg_10 DESC, quality.t DESC, quality.e DESC LIMIT 1
    )
)
SELECT step_no, t AS tfidf_tenths, e AS entity_tenths, k AS knowledge_tenths, ndcg_10 FROM path
