-- uses: tokenize_posts
SELECT post_id, idx, token, coalesce(lexicon.lemma, token) AS lemma, coalesce(lexicon.pos, 'X') AS pos
FROM tokenize_posts LEFT JOIN lexicon ON form = token
