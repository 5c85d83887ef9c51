-- All posts of the accounts that have a profile and are not protected.
-- uses: flatten_posts, profile_features
SELECT * FROM flatten_posts WHERE user_id IN (SELECT user_id FROM profile_features WHERE NOT protected)
