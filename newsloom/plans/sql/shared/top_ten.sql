-- The ten best offers of every request and model in "scores", which the statement has to name.
SELECT *, row_number() OVER (PARTITION BY model, impression_id ORDER BY score DESC, pos)::INTEGER AS rank
FROM scores
QUALIFY rank <= 10
