-- uses: tokenize_posts = tagged_tokens, classify_tokens
WITH described AS (
    SELECT user_id, tokenize_posts.*, kind,
           count(*) FILTER (idx = 0 OR sent_start) OVER (PARTITION BY post_id) AS n_sentences
    FROM tokenize_posts JOIN classify_tokens USING (post_id, idx) JOIN tagged_posts ON text_id = post_id
), authors AS (
    SELECT user_id, count(*) AS n_posts, sum(length(text)) AS n_chars
    FROM tagged_posts WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, n_posts,
       count(idx) / n_posts AS tokens_count,
       coalesce(sum(length(token)) FILTER (kind = 'alpha'), 0) / n_posts AS word_length,
       coalesce(sum(1 / n_sentences), 0) / n_posts AS sent_length,
       count(DISTINCT coalesce(lemma, token)) FILTER (kind = 'alpha') / n_posts AS vocab_size,
       n_chars / n_posts AS tweet_length,
       count(*) FILTER (ent = 'B') / n_posts AS named_entities,
       count(*) FILTER (kind = 'question') / n_posts AS question_marks,
       count(*) FILTER (kind = 'exclamation') / n_posts AS exclamation_marks,
       count(*) FILTER (kind = 'number') / n_posts AS numbers,
       count(*) FILTER (kind = 'alpha' AND pos = 'ADJ') / n_posts AS adjectives,
       count(*) FILTER (kind = 'emoticon') / n_posts AS emoticons,
       count(*) FILTER (kind = 'special') / n_posts AS special_characters
FROM authors LEFT JOIN described USING (user_id)
GROUP BY user_id, n_posts, n_chars
