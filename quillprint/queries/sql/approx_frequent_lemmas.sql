-- uses: flatten_posts, word_uses
SELECT lemma, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_words
FROM word_uses JOIN flatten_posts USING (post_id)
WHERE NOT is_repost
GROUP BY lemma
QUALIFY occurrences * 1000 >= total_words
