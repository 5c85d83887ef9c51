-- uses: stored_centroids
PIVOT stored_centroids ON feature IN (
    'followers_friends_ratio', 'is_verified', 'has_profile_url',
    'hashtags', 'mentions', 'favs', 'rts', 'media_ll', 'url_ll', 'reply_ll',
    'tokens_count', 'word_length', 'sent_length', 'vocab_size', 'tweet_length', 'named_entities',
    'question_marks', 'exclamation_marks', 'numbers', 'adjectives', 'emoticons', 'special_characters'
) USING first(mean)
