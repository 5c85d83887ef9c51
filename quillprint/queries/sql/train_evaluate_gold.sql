-- uses: labelled_authors = file_labels, labelled_units, predict_gold
SELECT (SELECT count(DISTINCT user_id) FROM labelled_units WHERE roster_name = 'corpus') AS trained,
       (SELECT count(DISTINCT mbti) FROM labelled_units WHERE roster_name = 'corpus') AS labels,
       (SELECT count(*) FROM labelled_authors WHERE roster_name = 'gold') AS gold_authors,
       count(*) AS scored, count(*) FILTER (prediction = gold) AS correct,
       correct / scored AS accuracy, avg(error) AS mean_error
FROM predict_gold
