-- Each user's entities and mean entity vector.
-- uses: entity_profiles
SELECT user_id, history_count, entities, list_transform(vector, lambda x: round(x, 12)) AS vector FROM entity_profiles
