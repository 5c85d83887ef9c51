-- The feature values of the labelled authors of each roster.
-- uses: model_inputs, labelled_authors
SELECT * FROM model_inputs JOIN labelled_authors USING (user_id)
