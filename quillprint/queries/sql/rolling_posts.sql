-- Each public account's retained posts with no cutoff.
-- uses: public_posts
SELECT *, 0 AS variant
FROM public_posts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) <= 120 AND NOT is_repost
