-- Public posts up to the snapshot cutoff, numbered from each author's newest.
-- uses: public_posts
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC)::INTEGER AS recency
FROM public_posts
WHERE post_id <= 1297503860567801856
