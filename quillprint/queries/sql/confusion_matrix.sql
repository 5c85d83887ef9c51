-- uses: predict_gold
SELECT gold, prediction, count(*) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY gold) AS gold_share, avg(error) AS mean_error
FROM predict_gold
GROUP BY gold, prediction
