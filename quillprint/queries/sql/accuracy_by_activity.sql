-- uses: predict_gold, engagement_features
SELECT CASE WHEN n_posts >= 60 THEN 60 WHEN n_posts >= 20 THEN 20 WHEN n_posts >= 5 THEN 5 ELSE 1 END
           AS min_posts,
       count(*) AS scored, count(*) FILTER (prediction = gold) AS correct,
       correct / scored AS accuracy, avg(error) AS mean_error
FROM predict_gold JOIN engagement_features USING (user_id)
GROUP BY min_posts
