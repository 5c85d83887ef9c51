-- uses: tokenize_posts
WITH marked AS (
    SELECT post_id, idx, regexp_full_match(token, '[.!?]+') AS ends FROM tokenize_posts
), started AS (
    SELECT *, idx = 0 OR NOT ends AND lag(ends) OVER (PARTITION BY post_id ORDER BY idx) AS starts
    FROM marked
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY post_id ORDER BY idx)::INTEGER - 1 AS sent_idx
    FROM started
)
SELECT post_id, sent_idx, min(idx) AS start_idx, count(*)::INTEGER AS n_tokens
FROM numbered
GROUP BY ALL
