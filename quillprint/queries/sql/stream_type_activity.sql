-- uses: labelled_authors, profile_features
SELECT created_at::DATE AS post_date, mbti,
       count(DISTINCT id) AS n_posts,
       count(DISTINCT id) FILTER (in_reply_to_status_id != 0) AS replies,
       count(DISTINCT id) FILTER (retweeted_status IS NOT NULL) AS reposts,
       count(DISTINCT user_id) AS authors
FROM posts JOIN labelled_authors USING (user_id) JOIN profile_features USING (user_id)
WHERE roster_name = 'corpus' AND NOT protected
GROUP BY ALL
