-- uses: selected_posts = rolling_posts, engagement_features, current_predictions
SELECT user_id, n_posts, prediction, error FROM current_predictions JOIN engagement_features USING (user_id)
