-- uses: current_predictions, read_roster_files
SELECT user_id, prediction, error
FROM current_predictions
WHERE user_id IN (SELECT user_id FROM read_roster_files WHERE roster_name = 'inference')
