-- uses: feature_names, centroid_gaps
WITH omissions AS (
    SELECT DISTINCT unnest(['none', feature, feature_group]) AS left_out FROM feature_names
), predictions AS (
    SELECT left_out, gold, label AS prediction, sum(gap) / 100000 AS error
    FROM centroid_gaps
    JOIN feature_names USING (feature)
    JOIN omissions ON left_out NOT IN (feature, feature_group)
    WHERE roster_name = 'gold'
    GROUP BY left_out, user_id, gold, label
    QUALIFY row_number() OVER (PARTITION BY left_out, user_id ORDER BY sum(gap), label) = 1
)
SELECT left_out,
       count(*) AS scored, count(*) FILTER (prediction = gold) AS correct,
       correct / scored AS accuracy, avg(error) AS mean_error
FROM predictions
GROUP BY left_out
