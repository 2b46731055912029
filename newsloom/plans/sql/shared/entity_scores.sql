-- The entity and the knowledge-aware score of every offer.
-- uses: entity_profiles, offers
WITH measured AS (
    SELECT offers.*, coalesce(list_dot_product(a.vector, p.vector) / nullif(a.size * p.size, 0), 0) AS cosine,
           len(a.entities) AS own, len(p.entities) AS seen, len(list_intersect(a.entities, p.entities)) AS shared
    FROM offers JOIN entity_features a USING (news_id) JOIN entity_profiles p USING (impression_id)
)
SELECT impression_id, user_id, pos, news_id, label, round(cosine, 9) AS entity,
       round(if(own * seen > 0, 0.7 * cosine + 0.3 * (shared / (own + seen - shared)), cosine), 9) AS knowledge
FROM measured
