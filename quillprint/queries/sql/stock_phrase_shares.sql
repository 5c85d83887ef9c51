-- uses: flatten_posts, tokenize_posts, frequent_phrases
WITH own AS (
    SELECT post_id, user_id, list(token ORDER BY idx) AS tokens, count(token) AS n_tokens
    FROM flatten_posts LEFT JOIN tokenize_posts USING (post_id)
    WHERE NOT is_repost AND user_id IS NOT NULL
    GROUP BY ALL
), covered AS (
    SELECT DISTINCT post_id, unnest(range(idx, idx + phrases.n_tokens)) AS idx
    FROM tokenize_posts
    JOIN frequent_phrases AS phrases ON token = split_part(phrase, ' ', 1) AND phrases.n_tokens >= 3
    JOIN own USING (post_id)
    WHERE array_to_string(tokens[idx + 1:idx + phrases.n_tokens], ' ') = phrase
)
SELECT user_id, sum(n_tokens)::BIGINT AS n_tokens, coalesce(sum(n_covered), 0)::BIGINT AS n_in_phrases,
       coalesce(sum(n_covered), 0) / greatest(sum(n_tokens), 1) AS share
FROM own LEFT JOIN (SELECT post_id, count(*) AS n_covered FROM covered GROUP BY post_id) USING (post_id)
GROUP BY user_id
