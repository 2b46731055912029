-- The AUC of each model's rows in "examples", which the statement has to name, from their mid-ranks.
WITH ranked AS (
    SELECT model, label,
           rank() OVER (PARTITION BY model ORDER BY score)
               + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS place
    FROM examples
)
SELECT model, count(*) AS examples, sum(label)::BIGINT AS positives,
       (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * (count(*) - positives), 0) AS auc
FROM ranked GROUP BY model
