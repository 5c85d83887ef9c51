-- uses: profile_features, retained_posts
SELECT DISTINCT user_id,
       CASE protected WHEN true THEN 'protected' WHEN false THEN 'no_posts' ELSE 'unavailable' END AS reason
FROM roster LEFT JOIN profile_features USING (user_id) ANTI JOIN retained_posts USING (user_id)
WHERE user_id IS NOT NULL
