-- uses: model_inputs = units_with_reply_rate, predict_gold
SELECT * FROM predict_gold
