-- The feature table under each timeline limit, which is the variant.
-- uses: selected_posts = swept_posts, rounded_features
SELECT * FROM rounded_features
