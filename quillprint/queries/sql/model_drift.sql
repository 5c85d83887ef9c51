-- uses: stored_centroids, centroid_units
SELECT mbti, feature, stored_value, fresh_value, round(fresh_value - stored_value, 5) AS shift
FROM (SELECT mbti, feature, mean AS stored_value FROM stored_centroids WHERE file_name = 'model.tsv')
FULL JOIN (SELECT label AS mbti, feature, mean / 100000 AS fresh_value FROM centroid_units)
    USING (mbti, feature)
