-- The posts behind each feature row. An author can have several rows, told apart by variant.
-- uses: ranked_posts
SELECT *, 0 AS variant FROM ranked_posts WHERE recency <= 120 AND NOT is_repost
