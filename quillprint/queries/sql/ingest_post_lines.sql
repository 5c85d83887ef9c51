WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line END AS j FROM post_lines
), typed AS (
    SELECT line_id, j,
           list_transform(
               json_extract(j, ['$.id', '$.user.id', '$.favorite_count', '$.retweet_count',
                                '$.in_reply_to_status_id']),
               lambda v: try_cast(regexp_extract(v::VARCHAR, '^-?[0-9]+$') AS BIGINT)) AS integers,
           list_transform(
               json_extract(j, ['$.entities.hashtags', '$.entities.user_mentions',
                                '$.entities.urls', '$.entities.media']),
               lambda v: if(json_type(v) = 'ARRAY', json_array_length(v)::BIGINT, NULL)) AS sizes,
           if(json_type(j, '$.text') = 'VARCHAR', json_extract_string(j, '$.text'), NULL) AS text
    FROM parsed
)
SELECT line_id, integers[1] AS post_id, integers[2] AS user_id, text,
       coalesce(sizes[1], 0) AS hashtags_count,
       coalesce(sizes[2], 0) AS mentions_count,
       coalesce(integers[3], 0) AS fav_count,
       coalesce(integers[4], 0) AS rt_count,
       sizes[4] IS NOT NULL AS has_media,
       coalesce(sizes[3] > 0, false) AS has_url,
       coalesce(integers[5] != 0, false) AS is_reply,
       coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS is_repost,
       text IS NULL OR list_count(integers[2:4]) < 3 OR list_count(sizes[1:3]) < 3 AS is_malformed
FROM typed
WHERE integers[1] IS NOT NULL
