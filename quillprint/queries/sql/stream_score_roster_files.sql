-- uses: read_roster_files, profile_features, current_predictions
SELECT DISTINCT file_name, user_id, prediction, error,
       CASE WHEN protected IS NULL THEN 'unavailable' WHEN protected THEN 'protected'
            WHEN prediction IS NULL THEN 'no_posts' END AS reason
FROM read_roster_files
LEFT JOIN profile_features USING (user_id)
LEFT JOIN current_predictions USING (user_id)
