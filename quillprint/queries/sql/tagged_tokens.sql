-- The hand-annotated tokens, one per row.
SELECT post_id, idx, annotated.form AS token, annotated.lemma, annotated.pos, annotated.ent,
       annotated.sent_start
FROM (SELECT text_id AS post_id, generate_subscripts(tokens, 1) - 1 AS idx, unnest(tokens) AS annotated
      FROM tagged_posts)
