-- uses: retained_posts, latest_posts
SELECT post.user_id,
       count(DISTINCT post_id) AS n_posts,
       count(reply.id) AS replies,
       count(DISTINCT reply.user_id) AS repliers,
       replies / n_posts AS reply_rate
FROM retained_posts AS post
LEFT JOIN latest_posts AS reply
    ON nullif(in_reply_to_status_id, 0) = post_id AND reply.user_id IS DISTINCT FROM post.user_id
GROUP BY post.user_id
