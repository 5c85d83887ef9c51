-- uses: predict_gold, centroid_gaps
SELECT feature, avg(gap) / 100000 AS mean_gap, max(gap) / 100000 AS max_gap,
       sum(gap) / nullif(sum(sum(gap)) OVER (), 0) AS gap_share
FROM centroid_gaps JOIN predict_gold USING (user_id)
WHERE roster_name = 'gold' AND label = prediction
GROUP BY feature
