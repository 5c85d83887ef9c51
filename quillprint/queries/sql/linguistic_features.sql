-- uses: post_features
SELECT * EXCLUDE (variant, hashtags, mentions, favs, rts, media_ll, url_ll, reply_ll) FROM post_features
