-- The nearest label for each gold author and variant.
-- uses: centroid_gaps
SELECT variant, user_id, label AS prediction, gold, sum(gap) / 100000 AS error
FROM centroid_gaps
WHERE roster_name = 'gold'
GROUP BY variant, user_id, label, gold
QUALIFY row_number() OVER (PARTITION BY variant, user_id ORDER BY sum(gap), label) = 1
