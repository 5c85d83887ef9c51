-- The nearest row of every accepted model file for every feature row.
-- uses: feature_units, stored_centroids
SELECT file_name, user_id, variant, mbti AS prediction, round_even(distance, 0)::DOUBLE / 100000 AS error
FROM (
    SELECT file_name, user_id, variant, mbti, model_order,
           sum(abs(units::DECIMAL(30, 7) - (mean * 100000)::DECIMAL(30, 7))) AS distance
    FROM feature_units JOIN stored_centroids USING (feature)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY file_name, user_id, variant ORDER BY distance, model_order) = 1
