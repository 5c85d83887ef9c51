-- The profile behind each feature row.
-- uses: selected_posts, profile_features
SELECT * FROM (SELECT DISTINCT user_id, variant FROM selected_posts) JOIN profile_features USING (user_id)
