-- uses: texts = refreshed_posts, selected_posts = refreshed_posts
-- uses: selected_profiles = refreshed_profiles, rounded_features
WITH listed AS (
    SELECT * EXCLUDE (n_posts) FROM rounded_features WHERE user_id IN (SELECT user_id FROM roster)
)
SELECT user_id,
       CASE WHEN earlier.description IS NULL THEN 'inserted' WHEN later.description IS NULL THEN 'deleted'
            WHEN earlier = later THEN 'kept' ELSE 'updated' END AS outcome,
       later.* EXCLUDE (user_id)
FROM (SELECT * EXCLUDE (variant) FROM listed WHERE variant = 'before') AS earlier
FULL JOIN (SELECT * EXCLUDE (variant) FROM listed WHERE variant = 'after') AS later USING (user_id)
