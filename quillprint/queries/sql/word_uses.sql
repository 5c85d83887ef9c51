-- Every token of letters only, with its lemma.
-- uses: classify_tokens, lemmatize_and_tag
SELECT post_id, token, lemma
FROM classify_tokens JOIN lemmatize_and_tag USING (post_id, idx, token)
WHERE kind = 'alpha'
