-- The content recommenders' scores judged as click predictions.
-- uses: examples=content_scores, click_predictions
SELECT * FROM click_predictions
