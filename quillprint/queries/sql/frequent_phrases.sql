-- uses: flatten_posts, tokenize_posts
WITH RECURSIVE sequences AS (
    SELECT tokens, min(post_id) AS text_id, count(*) AS copies
    FROM (
        SELECT post_id, list(token ORDER BY idx) AS tokens
        FROM tokenize_posts JOIN flatten_posts USING (post_id)
        WHERE NOT is_repost GROUP BY post_id
    )
    GROUP BY tokens
), uses AS (
    SELECT text_id, copies, generate_subscripts(tokens, 1) AS start, []::VARCHAR[] AS words FROM sequences
    UNION ALL
    SELECT text_id, uses.copies, start, tokens[start:start + len(words)] AS longer
    FROM uses JOIN sequences USING (text_id)
    WHERE start + len(words) <= len(tokens)
    QUALIFY count(DISTINCT text_id) OVER (PARTITION BY array_to_string(longer, ' ')) >= 5
), frequent AS (
    SELECT words, count(*) AS n_texts, sum(copies)::BIGINT AS n_posts
    FROM (SELECT DISTINCT text_id, copies, words FROM uses WHERE len(words) > 0)
    GROUP BY words
)
SELECT array_to_string(words, ' ') AS phrase, len(words)::INTEGER AS n_tokens, n_texts, n_posts
FROM frequent
ANTI JOIN (SELECT unnest([words[2:], words[:len(words) - 1]]) AS words FROM frequent) USING (words)
