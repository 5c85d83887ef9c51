-- uses: centroid_gaps, feature_separation
WITH tied AS (
    SELECT user_id, label, gold,
           coalesce(sum(gap / 100000 / deviation) FILTER (min_value < max_value), 0) AS distance
    FROM centroid_gaps JOIN feature_separation USING (feature)
    WHERE roster_name = 'gold'
    GROUP BY user_id, label, gold
    QUALIFY distance <= min(distance) OVER (PARTITION BY user_id) * (1 + 1e-9)
)
SELECT user_id, min(label) AS prediction, gold, arg_min(distance, label) AS error FROM tied GROUP BY ALL
