-- The texts to annotate.
-- uses: flatten_posts
SELECT post_id, user_id, text FROM flatten_posts
