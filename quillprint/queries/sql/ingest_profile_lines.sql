WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line END AS j FROM profile_lines
), typed AS (
    SELECT line_id,
           list_transform(json_extract(j, ['$.id', '$.followers_count', '$.friends_count']),
               lambda v: try_cast(regexp_extract(v::VARCHAR, '^-?[0-9]+$') AS BIGINT)) AS integers,
           list_transform(json_extract(j, ['$.description', '$.url']),
               lambda v: if(json_type(v) = 'VARCHAR', json_extract_string(v, '$'), NULL)) AS strings,
           list_transform(json_extract(j, ['$.verified', '$.protected']),
               lambda v: if(json_type(v) = 'BOOLEAN', v::VARCHAR = 'true', NULL)) AS flags
    FROM parsed
)
SELECT line_id, integers[1] AS user_id,
       coalesce(strings[1], '') AS description,
       CASE WHEN integers[2] IS NULL OR integers[3] IS NULL THEN 0
            WHEN integers[2] = 0 THEN integers[3]
            ELSE integers[3] / integers[2] END AS followers_friends_ratio,
       coalesce(flags[1], false) AS is_verified,
       coalesce(strings[2] != '', false) AS has_profile_url,
       coalesce(flags[2], false) AS protected,
       list_count(integers) < 3 OR flags[1] IS NULL AS is_malformed
FROM typed
WHERE integers[1] IS NOT NULL
