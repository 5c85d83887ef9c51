-- uses: gold_predictions
SELECT * EXCLUDE (variant) FROM gold_predictions
