-- uses: selected_posts = rolling_posts, engagement_features
SELECT * FROM engagement_features
