-- uses: labelled_units
SELECT feature, avg(amount) AS mean_value, min(amount) AS min_value, max(amount) AS max_value,
       stddev_pop(amount) AS deviation,
       if(min_value < max_value, var_pop(label_mean) / var_pop(amount), NULL) AS explained
FROM (
    SELECT feature, units / 100000 AS amount, avg(amount) OVER (PARTITION BY feature, mbti) AS label_mean
    FROM labelled_units WHERE roster_name = 'corpus'
)
GROUP BY feature
