-- uses: texts = document_texts, post_text_counts, word_uses
SELECT post_id AS doc_id, n_tokens::DOUBLE AS tokens_count, n_letters::DOUBLE AS word_length,
       n_tokens / greatest(n_sentences, 1) AS sent_length, coalesce(words, 0)::DOUBLE AS vocab_size,
       n_chars::DOUBLE AS tweet_length, 0::DOUBLE AS named_entities,
       n_questions::DOUBLE AS question_marks, n_exclamations::DOUBLE AS exclamation_marks,
       n_numbers::DOUBLE AS numbers, 0::DOUBLE AS adjectives, n_emoticons::DOUBLE AS emoticons,
       n_special::DOUBLE AS special_characters
FROM post_text_counts
LEFT JOIN (SELECT post_id, count(DISTINCT token) AS words FROM word_uses GROUP BY ALL) USING (post_id)
