-- Every labelled author's absolute difference to every centroid, feature by feature.
-- uses: labelled_units, centroid_units
SELECT roster_name, variant, user_id, mbti AS gold, label, feature, abs(units - mean) AS gap
FROM labelled_units JOIN centroid_units USING (variant, feature)
