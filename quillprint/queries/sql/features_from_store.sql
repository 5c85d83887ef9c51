-- uses: texts = refreshed_posts, selected_posts = refreshed_posts
-- uses: selected_profiles = refreshed_profiles, rounded_features
SELECT * EXCLUDE (variant, n_posts) FROM rounded_features
WHERE variant = 'after' AND user_id IN (SELECT user_id FROM roster WHERE roster_name = 'inference')
