-- Each label's mean of each feature in whole units, exact halves going to the even unit.
-- uses: labelled_units
SELECT variant, mbti AS label, feature, count(*) AS n, sum(units) AS total,
       total // n + (2 * (total % n) + total // n % 2 > n)::INTEGER AS mean
FROM labelled_units
WHERE roster_name = 'corpus'
GROUP BY variant, mbti, feature
