-- The profiles before and after the delivery, as two variants.
-- uses: profile_features, merge_profiles
SELECT *, 'before' AS variant FROM profile_features
UNION ALL
SELECT * EXCLUDE (outcome), 'after' FROM merge_profiles
