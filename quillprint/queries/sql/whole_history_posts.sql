-- Every original post of the public accounts.
-- uses: public_posts
SELECT *, 0 AS variant FROM public_posts WHERE NOT is_repost
