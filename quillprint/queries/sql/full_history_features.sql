-- uses: selected_posts = whole_history_posts, rounded_features
SELECT * EXCLUDE (variant, description) FROM rounded_features
