-- The stop words as one list.
SELECT coalesce(list(lower(word)), []) AS stops FROM stop_words
