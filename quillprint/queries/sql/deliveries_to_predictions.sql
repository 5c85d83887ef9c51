-- uses: lexicon = no_lexicon, gazetteer = no_gazetteer, labelled_authors = file_labels
-- uses: texts = refreshed_posts, selected_posts = refreshed_posts
-- uses: selected_profiles = refreshed_profiles, feature_units, centroid_units
WITH authors AS (
    SELECT * FROM labelled_authors WHERE roster_name IN ('corpus', 'gold')
    UNION
    SELECT roster_name, user_id, NULL FROM read_roster_files WHERE roster_name = 'inference'
), activity AS (
    SELECT user_id, count(*) AS n FROM selected_posts WHERE variant = 'after' GROUP BY ALL
), nearest AS (
    SELECT user_id, label, sum(abs(units - mean)) / 100000 AS distance
    FROM feature_units JOIN centroid_units USING (variant, feature)
    WHERE variant = 'after'
    GROUP BY user_id, label
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(abs(units - mean)), label) = 1
)
SELECT roster_name, user_id, mbti, coalesce(n, 0) AS n_posts,
       CASE WHEN protected IS NULL THEN 'unavailable' WHEN protected THEN 'protected'
            WHEN n IS NULL THEN 'no_posts' END AS reason,
       if(roster_name = 'corpus', NULL, label) AS prediction,
       if(roster_name = 'corpus', NULL, distance) AS error
FROM authors
LEFT JOIN merge_profiles USING (user_id)
LEFT JOIN activity USING (user_id)
LEFT JOIN nearest USING (user_id)
