-- uses: stored_predictions, audit_model_files, labelled_authors
SELECT file_name, labels,
       count(*) AS scored, count(*) FILTER (prediction = gold) AS correct,
       correct / scored AS accuracy, avg(error) AS mean_error
FROM stored_predictions
JOIN audit_model_files USING (file_name)
JOIN (SELECT user_id, mbti AS gold FROM labelled_authors WHERE roster_name = 'gold') USING (user_id)
GROUP BY file_name, labels
