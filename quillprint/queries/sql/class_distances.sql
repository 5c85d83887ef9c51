-- uses: feature_units, centroid_units
SELECT user_id, label AS mbti, summed / 100000 AS distance,
       row_number() OVER (PARTITION BY user_id ORDER BY summed, label)::INTEGER AS place,
       (summed - min(summed) OVER (PARTITION BY user_id)) / 100000 AS margin
FROM (
    SELECT user_id, label, sum(abs(units - mean)) AS summed
    FROM feature_units JOIN centroid_units USING (feature)
    WHERE user_id IN (SELECT user_id FROM roster)
    GROUP BY ALL
)
