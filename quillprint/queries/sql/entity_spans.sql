-- uses: tokenize_posts
WITH parts AS (
    SELECT entry_id, len(phrase) AS width, generate_subscripts(phrase, 1) - 1 AS step, unnest(phrase) AS token
    FROM gazetteer
), matches AS (
    SELECT DISTINCT post_id, min(idx) AS first_idx, max(idx) AS last_idx
    FROM tokenize_posts JOIN parts USING (token)
    GROUP BY post_id, entry_id, width, idx - step
    HAVING count(*) = width
), opened AS (
    SELECT *, coalesce(first_idx > max(last_idx) OVER (PARTITION BY post_id ORDER BY first_idx, last_idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM matches
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY post_id ORDER BY first_idx, last_idx) AS span
    FROM opened
)
SELECT post_id, min(first_idx) AS start_idx, max(last_idx) AS end_idx FROM numbered GROUP BY post_id, span
