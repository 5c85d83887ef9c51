-- Each post feature as an exact fraction. Tokens per sentence are summed to 20 decimals, and the
-- sum is kept to 14.
-- uses: selected_posts, post_text_counts, word_uses
WITH vocabularies AS (
    SELECT user_id, variant, count(DISTINCT lemma) AS lemmas
    FROM selected_posts LEFT JOIN word_uses USING (post_id)
    GROUP BY ALL
), totals AS (
    SELECT user_id, variant, count(*) AS n_posts,
           sum(hashtags_count) AS hashtags, sum(mentions_count) AS mentions,
           sum(fav_count) AS favs, sum(rt_count) AS rts, sum(has_media::INTEGER) AS media_ll,
           sum(has_url::INTEGER) AS url_ll, sum(is_reply::INTEGER) AS reply_ll,
           sum(n_tokens) AS tokens_count, sum(n_letters) AS word_length,
           (sum(n_tokens * 100000000000000000000 // greatest(n_sentences, 1)) + 500000) // 1000000
               AS sent_length,
           any_value(lemmas)::HUGEINT AS vocab_size, sum(n_chars) AS tweet_length,
           sum(n_entities) AS named_entities, sum(n_questions) AS question_marks,
           sum(n_exclamations) AS exclamation_marks, sum(n_numbers) AS numbers,
           sum(n_adjectives) AS adjectives, sum(n_emoticons) AS emoticons,
           sum(n_special) AS special_characters
    FROM selected_posts
    JOIN post_text_counts USING (post_id, user_id)
    JOIN vocabularies USING (user_id, variant)
    GROUP BY user_id, variant
)
SELECT *, n_posts::HUGEINT * if(feature = 'sent_length', 100000000000000, 1) AS divisor
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (user_id, variant, n_posts)) INTO NAME feature VALUE total)
