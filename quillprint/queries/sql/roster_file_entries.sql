-- The last entry under each outer key of every file that holds a JSON object.
SELECT file_name, entry.key AS entry_key, roster_name, entry.type = 'OBJECT' AS is_object,
       try_cast(trim(regexp_extract(json_extract(entry.value, '$.user_id')::VARCHAR,
                                    '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS user_id,
       json_extract_string(entry.value, '$.mbti') AS mbti
FROM roster_files, json_each(CASE WHEN json_valid(content) THEN content END) AS entry
QUALIFY row_number() OVER (PARTITION BY file_name, entry.key ORDER BY entry.id DESC) = 1
