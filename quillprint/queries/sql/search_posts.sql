-- uses: flatten_posts
SELECT DISTINCT term, post_id, user_id, length(text) AS text_length
FROM flatten_posts JOIN search_terms ON contains(text, term)
