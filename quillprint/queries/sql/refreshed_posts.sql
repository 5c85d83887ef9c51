-- The retained posts before and after the deliveries. A post's text can differ between the two,
-- so its id is made unique per variant.
-- uses: flatten_posts, merge_posts, refreshed_profiles
SELECT * REPLACE (variant || post_id AS post_id)
FROM (
    SELECT *
    FROM (SELECT *, 'before' AS variant FROM flatten_posts
          UNION ALL SELECT * EXCLUDE (outcome), 'after' FROM merge_posts)
    SEMI JOIN (SELECT * FROM refreshed_profiles WHERE NOT protected) USING (user_id, variant)
    WHERE post_id <= 1297503860567801856
    QUALIFY row_number() OVER (PARTITION BY user_id, variant ORDER BY post_id DESC) <= 120 AND NOT is_repost
)
