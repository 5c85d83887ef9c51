-- uses: labelled_units, centroid_units
WITH without_author AS (
    SELECT user_id, mbti AS gold, label, units,
           total - if(label = mbti, units, 0) AS rest, nullif(n - (label = mbti)::INTEGER, 0) AS others
    FROM labelled_units JOIN centroid_units USING (feature)
    WHERE roster_name = 'corpus'
), distances AS (
    SELECT user_id, gold, label,
           sum(abs(units - rest // others - (2 * (rest % others) + rest // others % 2 > others)::INTEGER))
               AS distance
    FROM without_author GROUP BY ALL
)
SELECT user_id, gold, if(distance IS NULL, NULL, label) AS prediction, distance / 100000 AS error
FROM distances
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance NULLS LAST, label) = 1
