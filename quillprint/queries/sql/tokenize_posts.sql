-- uses: texts
SELECT post_id, generate_subscripts(tokens, 1)::INTEGER - 1 AS idx, unnest(tokens) AS token
FROM (
    SELECT post_id, regexp_extract_all(text,
        'https?://[^ \t\r\n]+|@[\p{L}\p{N}_]+|[:;]-?[()]+|\p{Nd}+(?:[.,/]\p{Nd}+)+|[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|\.{2,}|[^ \t\r\n]'
    ) AS tokens
    FROM texts
)
