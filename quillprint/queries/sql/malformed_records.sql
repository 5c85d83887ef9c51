-- uses: latest_posts, latest_profiles
SELECT 'posts' AS table_name, id AS record_id, field_name
FROM latest_posts, (VALUES
    ('user_id', user_id IS NULL), ('text', text IS NULL),
    ('favorite_count', favorite_count IS NULL), ('retweet_count', retweet_count IS NULL),
    ('hashtags', entities.hashtags IS NULL), ('user_mentions', entities.user_mentions IS NULL),
    ('urls', entities.urls IS NULL)) AS fields(field_name, is_missing)
WHERE is_missing
UNION ALL
SELECT 'profiles', id, field_name
FROM latest_profiles, (VALUES
    ('followers_count', followers_count IS NULL), ('friends_count', friends_count IS NULL),
    ('verified', verified IS NULL)) AS fields(field_name, is_missing)
WHERE is_missing
