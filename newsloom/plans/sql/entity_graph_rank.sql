-- Entity scores after ten steps of spreading clicks over the graph.
-- uses: edges, build_interactions
WITH RECURSIVE clicks AS (
    SELECT news_id, coalesce(clicks, 0) AS clicks
    FROM (SELECT DISTINCT news_id FROM edges)
    LEFT JOIN (SELECT news_id, sum(label) AS clicks FROM build_interactions GROUP BY ALL) USING (news_id)
), bases AS (
    SELECT news_id, coalesce(clicks / nullif(sum(clicks) OVER (), 0), 1 / count(*) OVER ()) AS base FROM clicks
), links AS (
    SELECT *, count(*) OVER (PARTITION BY news_id) AS entities, count(*) OVER (PARTITION BY entity_id) AS articles
    FROM edges JOIN bases USING (news_id)
), walk AS (
    SELECT 1 AS step, entity_id, sum(base / entities) AS score FROM links GROUP BY entity_id
    UNION ALL
    SELECT step + 1, entity_id, sum((0.15 * base + 0.85 * inflow) / entities)
    FROM (
        SELECT step, news_id, sum(score / articles) AS inflow
        FROM walk JOIN links USING (entity_id) WHERE step < 10 GROUP BY step, news_id
    ) JOIN links USING (news_id)
    GROUP BY step, entity_id
)
SELECT DISTINCT entity_id, articles, score FROM walk JOIN links USING (entity_id) WHERE step = 10
