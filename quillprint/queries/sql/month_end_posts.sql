-- Each public account's retained posts at the end of every month; the variant is the month.
-- uses: public_posts, latest_posts
SELECT public_posts.*, variant
FROM public_posts
JOIN latest_posts ON id = post_id
JOIN (SELECT DISTINCT date_trunc('month', created_at)::DATE AS variant FROM latest_posts)
    ON date_trunc('month', created_at) <= variant
QUALIFY row_number() OVER (PARTITION BY public_posts.user_id, variant ORDER BY post_id DESC) <= 120
    AND NOT is_repost
