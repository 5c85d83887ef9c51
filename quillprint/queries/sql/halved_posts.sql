-- The retained posts of authors with at least two; the variant is the half that a post is in.
-- uses: ranked_posts
SELECT *, ['newer', 'older'][ntile(2) OVER (PARTITION BY user_id ORDER BY post_id DESC)] AS variant
FROM ranked_posts
WHERE recency <= 120 AND NOT is_repost
QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
