-- uses: rounded_features
SELECT * EXCLUDE (variant, n_posts) FROM rounded_features WHERE user_id IN (SELECT user_id FROM roster)
