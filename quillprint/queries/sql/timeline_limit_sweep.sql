-- uses: selected_posts = swept_posts, labelled_units, gold_predictions
SELECT post_limit,
       (SELECT count(DISTINCT user_id) FROM labelled_units
        WHERE roster_name = 'corpus' AND variant = post_limit) AS trained,
       count(gold) AS scored, count(*) FILTER (prediction = gold) AS correct,
       correct / nullif(scored, 0) AS accuracy, avg(error) AS mean_error
FROM unnest([10, 30, 60, 120, 240]) AS limits(post_limit)
LEFT JOIN gold_predictions ON variant = post_limit
GROUP BY post_limit
