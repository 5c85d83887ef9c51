-- uses: centroid_units
SELECT row_number() OVER (ORDER BY mbti)::INTEGER - 1 AS model_order, *
FROM (PIVOT (SELECT label AS mbti, feature, mean FROM centroid_units) ON feature IN (
    'followers_friends_ratio', 'is_verified', 'has_profile_url',
    'hashtags', 'mentions', 'favs', 'rts', 'media_ll', 'url_ll', 'reply_ll',
    'tokens_count', 'word_length', 'sent_length', 'vocab_size', 'tweet_length', 'named_entities',
    'question_marks', 'exclamation_marks', 'numbers', 'adjectives', 'emoticons', 'special_characters'
) USING first(mean / 100000))
