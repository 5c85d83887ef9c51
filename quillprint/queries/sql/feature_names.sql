-- The 22 features in column order, with their group.
SELECT feature, position,
       CASE WHEN position <= 3 THEN 'profile' WHEN position <= 10 THEN 'engagement'
            ELSE 'linguistic' END AS feature_group
FROM unnest([
    'followers_friends_ratio', 'is_verified', 'has_profile_url',
    'hashtags', 'mentions', 'favs', 'rts', 'media_ll', 'url_ll', 'reply_ll',
    'tokens_count', 'word_length', 'sent_length', 'vocab_size', 'tweet_length', 'named_entities',
    'question_marks', 'exclamation_marks', 'numbers', 'adjectives', 'emoticons', 'special_characters'
]) WITH ORDINALITY AS listed(feature, position)
