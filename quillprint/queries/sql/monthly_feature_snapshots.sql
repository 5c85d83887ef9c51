-- uses: selected_posts = month_end_posts, post_features
SELECT variant AS month_start, * EXCLUDE (variant) FROM post_features
