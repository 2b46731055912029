-- Each user's ten best candidates by the blend of the content scores.
-- uses: scores=blend_scores, top_ten
SELECT user_id, rank, news_id, score, tfidf, entity, knowledge FROM top_ten
