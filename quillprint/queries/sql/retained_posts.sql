-- uses: ranked_posts
SELECT user_id, post_id, recency FROM ranked_posts WHERE recency <= 120 AND NOT is_repost
