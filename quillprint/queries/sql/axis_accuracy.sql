-- uses: predict_gold
SELECT axis, count(gold) AS scored,
       count(*) FILTER (gold[place] = prediction[place]) AS correct,
       correct / nullif(scored, 0) AS accuracy,
       greatest(count(*) FILTER (gold[place] = axis[1]), count(*) FILTER (gold[place] = axis[2]))
           / nullif(scored, 0) AS majority_share
FROM (VALUES ('EI', 1), ('NS', 2), ('FT', 3), ('JP', 4)) AS axes(axis, place)
LEFT JOIN predict_gold
    ON regexp_full_match(gold, '[EI][NS][FT][JP]') AND regexp_full_match(prediction, '[EI][NS][FT][JP]')
GROUP BY axis
