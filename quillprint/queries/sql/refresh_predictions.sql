-- uses: texts = refreshed_posts, selected_posts = refreshed_posts
-- uses: selected_profiles = refreshed_profiles, current_predictions
SELECT user_id, earlier.prediction AS old_prediction, later.prediction, later.error,
       earlier.prediction IS DISTINCT FROM later.prediction AS is_changed
FROM (SELECT * FROM current_predictions WHERE variant = 'before') AS earlier
FULL JOIN (SELECT * FROM current_predictions WHERE variant = 'after') AS later USING (user_id)
WHERE user_id IN (SELECT user_id FROM roster WHERE roster_name = 'inference')
