-- uses: centroid_units, train_model
SELECT mbti, authors, train_model.* EXCLUDE (model_order, mbti)
FROM train_model JOIN (SELECT DISTINCT label AS mbti, n AS authors FROM centroid_units) USING (mbti)
