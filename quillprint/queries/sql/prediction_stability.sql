-- uses: selected_posts = halved_posts, feature_units, current_predictions
SELECT user_id, n_posts, older.prediction AS older_prediction, newer.prediction AS newer_prediction,
       sum(gap) / 100000 AS feature_shift
FROM (SELECT user_id, max(units) - min(units) AS gap FROM feature_units GROUP BY user_id, feature)
JOIN (SELECT user_id, count(*) AS n_posts FROM selected_posts GROUP BY user_id) USING (user_id)
JOIN current_predictions AS older USING (user_id)
JOIN current_predictions AS newer USING (user_id)
WHERE older.variant = 'older' AND newer.variant = 'newer'
    AND user_id IN (SELECT user_id FROM roster WHERE roster_name = 'inference')
GROUP BY ALL
