-- The 22 features and replies received per post.
-- uses: feature_units, replies_received
SELECT * FROM feature_units
UNION ALL
SELECT user_id, 0, 'reply_rate', round_even(replies * 100000 / n_posts, 0)::HUGEINT FROM replies_received
