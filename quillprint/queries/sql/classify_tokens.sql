-- uses: tokenize_posts
SELECT post_id, idx, token, CASE
    WHEN regexp_full_match(token, '\p{L}+') THEN 'alpha'
    WHEN regexp_full_match(token, '\p{P}+') THEN CASE
        WHEN token = '?' THEN 'question'
        WHEN token = '!' THEN 'exclamation'
        WHEN length(token) > 1 AND contains(token, ':') THEN 'emoticon'
        ELSE 'punct' END
    WHEN regexp_full_match(token, '[-+±~]?[.,]*\p{Nd}[\p{Nd}.,]*(/[.,]*\p{Nd}[\p{Nd}.,]*)?') THEN 'number'
    WHEN regexp_matches(token, '[^\x00-\x7F]') THEN 'special'
    ELSE 'other' END AS kind
FROM tokenize_posts
