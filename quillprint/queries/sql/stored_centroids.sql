-- Every value of every accepted model file.
-- uses: feature_names, model_file_lines, audit_model_files
SELECT file_name, model_order, cells[list_position(headings, 'mbti')] AS mbti, feature,
       try_cast(cells[list_position(headings, feature)] AS DOUBLE) AS mean
FROM model_file_lines JOIN audit_model_files USING (file_name)
JOIN feature_names ON list_contains(headings, feature)
WHERE status = 'ok' AND model_order >= 0
