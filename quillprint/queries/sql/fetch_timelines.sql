-- uses: merge_posts, profile_features
SELECT user_id, post_id,
       row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC)::INTEGER AS recency,
       text, hashtags_count, mentions_count, fav_count, rt_count, has_media, has_url, is_reply,
       is_malformed
FROM merge_posts
WHERE post_id <= 1297503860567801856
  AND user_id IN (SELECT user_id FROM profile_features WHERE NOT protected)
  AND user_id IN (SELECT user_id FROM roster WHERE roster_name = 'inference')
QUALIFY recency <= 120 AND NOT is_repost
