-- Each user's ten best candidates by hashed text.
-- uses: scores=text_scores, top_ten
SELECT user_id, rank, news_id, score FROM top_ten
