-- Each model's rows in "examples", which the statement has to name, judged as click predictions.
-- uses: pooled_auc
SELECT model, examples, positives, auc, accuracy, p AS click_precision, r AS click_recall,
       coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
FROM pooled_auc JOIN (
    SELECT model, avg(((score >= 0.5) = (label = 1))::INTEGER) AS accuracy,
           coalesce(avg(label) FILTER (score >= 0.5), 0) AS p,
           coalesce(avg((score >= 0.5)::INTEGER) FILTER (label = 1), 0) AS r
    FROM examples GROUP BY model
) USING (model)
