-- uses: selected_posts
SELECT user_id, count(*) AS n_posts, avg(hashtags_count) AS hashtags, avg(mentions_count) AS mentions,
       avg(fav_count) AS favs, avg(rt_count) AS rts, avg(has_media::INTEGER) AS media_ll,
       avg(has_url::INTEGER) AS url_ll, avg(is_reply::INTEGER) AS reply_ll
FROM selected_posts
GROUP BY user_id
