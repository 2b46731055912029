-- The knowledge-aware lists with their text.
-- uses: recommend_by_knowledge, cards
SELECT * FROM recommend_by_knowledge JOIN cards USING (news_id)
