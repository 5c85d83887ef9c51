-- uses: profile_features, public_posts, ranked_posts
SELECT account.user_id,
       count(post.post_id) AS archived,
       count(post.post_id) - count(recency) AS after_cutoff,
       count(*) FILTER (recency > 120) AS over_limit,
       count(*) FILTER (recency <= 120 AND post.is_repost) AS reposts,
       count(*) FILTER (recency <= 120 AND NOT post.is_repost) AS retained
FROM profile_features AS account
LEFT JOIN public_posts AS post USING (user_id)
LEFT JOIN ranked_posts USING (post_id)
WHERE NOT protected
GROUP BY ALL
