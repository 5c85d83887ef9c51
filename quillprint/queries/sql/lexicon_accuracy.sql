-- uses: tokenize_posts = tagged_tokens, lemmatize_and_tag
SELECT gold.pos, count(*) AS n_tokens, count(lexicon.form) AS known,
       count(*) FILTER (looked_up.pos = gold.pos) AS pos_correct,
       count(*) FILTER (looked_up.lemma = gold.lemma) AS lemma_correct
FROM tokenize_posts AS gold
JOIN lemmatize_and_tag AS looked_up USING (post_id, idx, token)
LEFT JOIN lexicon ON lexicon.form = token
WHERE gold.lemma IS NOT NULL AND gold.pos IS NOT NULL
GROUP BY gold.pos
