-- The feature values that models are fitted to and applied to.
-- uses: feature_units
SELECT * FROM feature_units
