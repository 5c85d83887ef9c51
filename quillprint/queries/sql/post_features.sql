-- The 19 post features, unrounded.
-- uses: post_totals
PIVOT (SELECT user_id, variant, n_posts, feature, total / divisor AS mean FROM post_totals)
ON feature IN (
    'hashtags', 'mentions', 'favs', 'rts', 'media_ll', 'url_ll', 'reply_ll',
    'tokens_count', 'word_length', 'sent_length', 'vocab_size', 'tweet_length', 'named_entities',
    'question_marks', 'exclamation_marks', 'numbers', 'adjectives', 'emoticons', 'special_characters'
) USING first(mean)
