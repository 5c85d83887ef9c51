-- uses: flatten_posts, word_uses
SELECT token, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT user_id) AS authors
FROM word_uses JOIN flatten_posts USING (post_id)
WHERE NOT is_repost AND token NOT IN (SELECT form FROM lexicon)
GROUP BY token
