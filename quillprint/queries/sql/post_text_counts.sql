-- uses: texts, classify_tokens, lemmatize_and_tag, segment_sentences, entity_spans
SELECT post_id, user_id, n_chars,
       count(idx) AS n_tokens,
       coalesce(any_value(sentences), 0) AS n_sentences,
       coalesce(any_value(spans), 0) AS n_entities,
       coalesce(sum(length(token)) FILTER (kind = 'alpha'), 0)::BIGINT AS n_letters,
       count(*) FILTER (kind = 'alpha' AND pos = 'ADJ') AS n_adjectives,
       count(*) FILTER (kind = 'question') AS n_questions,
       count(*) FILTER (kind = 'exclamation') AS n_exclamations,
       count(*) FILTER (kind = 'number') AS n_numbers,
       count(*) FILTER (kind = 'emoticon') AS n_emoticons,
       count(*) FILTER (kind = 'special') AS n_special
FROM (SELECT post_id, user_id, coalesce(length(text), 0) AS n_chars FROM texts)
LEFT JOIN (SELECT post_id, count(*) AS sentences FROM segment_sentences GROUP BY ALL) USING (post_id)
LEFT JOIN (SELECT post_id, count(*) AS spans FROM entity_spans GROUP BY ALL) USING (post_id)
LEFT JOIN (
    SELECT classify_tokens.*, pos FROM classify_tokens JOIN lemmatize_and_tag USING (post_id, idx)
) USING (post_id)
GROUP BY post_id, user_id, n_chars
