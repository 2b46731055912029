-- Every way to share ten tenths among the three content scores.
SELECT t || '/' || e AS model, t::INTEGER AS t, e::INTEGER AS e, (10 - t - e)::INTEGER AS k,
       t / 10 AS w_tfidf, e / 10 AS w_entity, (10 - t - e) / 10 AS w_knowledge
FROM range(11) texts(t), range(11) entities(e)
WHERE t + e <= 10
