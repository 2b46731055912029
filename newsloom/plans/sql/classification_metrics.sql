-- Each ranker's scores judged as click predictions.
-- uses: examples=ranker_examples, click_predictions
SELECT model AS ranker, * EXCLUDE (model) FROM click_predictions
