-- The feature table, with each row's variant and number of posts.
-- uses: selected_posts, selected_profiles, feature_units
SELECT user_id, variant, n_posts, description, wide.* EXCLUDE (user_id, variant)
       REPLACE (wide.is_verified = 1 AS is_verified, wide.has_profile_url = 1 AS has_profile_url)
FROM (PIVOT feature_units ON feature IN (
    'followers_friends_ratio', 'is_verified', 'has_profile_url',
    'hashtags', 'mentions', 'favs', 'rts', 'media_ll', 'url_ll', 'reply_ll',
    'tokens_count', 'word_length', 'sent_length', 'vocab_size', 'tweet_length', 'named_entities',
    'question_marks', 'exclamation_marks', 'numbers', 'adjectives', 'emoticons', 'special_characters'
) USING first(units / 100000)) AS wide
JOIN selected_profiles USING (user_id, variant)
JOIN (SELECT user_id, variant, count(*) AS n_posts FROM selected_posts GROUP BY ALL) USING (user_id, variant)
