-- uses: predict_gold
SELECT mbti,
       count(*) FILTER (gold = mbti) AS support,
       count(*) FILTER (prediction = mbti) AS predicted,
       count(*) FILTER (gold = prediction) AS correct,
       correct / nullif(predicted, 0) AS precision,
       correct / nullif(support, 0) AS recall,
       2 * correct / (support + predicted) AS f1
FROM (SELECT *, unnest(list_distinct([gold, prediction])) AS mbti FROM predict_gold)
GROUP BY mbti
