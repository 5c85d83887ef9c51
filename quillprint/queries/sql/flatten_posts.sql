-- uses: latest_posts
SELECT id AS post_id, user_id, text,
       coalesce(len(entities.hashtags), 0) AS hashtags_count,
       coalesce(len(entities.user_mentions), 0) AS mentions_count,
       coalesce(favorite_count, 0) AS fav_count,
       coalesce(retweet_count, 0) AS rt_count,
       entities.media IS NOT NULL AS has_media,
       coalesce(len(entities.urls) > 0, false) AS has_url,
       coalesce(in_reply_to_status_id != 0, false) AS is_reply,
       retweeted_status IS NOT NULL AS is_repost,
       user_id IS NULL OR text IS NULL OR favorite_count IS NULL OR retweet_count IS NULL
           OR entities.hashtags IS NULL OR entities.user_mentions IS NULL
           OR entities.urls IS NULL AS is_malformed
FROM latest_posts
