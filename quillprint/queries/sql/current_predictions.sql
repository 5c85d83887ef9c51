-- The predictions of the model in use.
-- uses: stored_predictions
SELECT * EXCLUDE (file_name) FROM stored_predictions WHERE file_name = 'model.tsv'
