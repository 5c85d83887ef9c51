-- uses: profile_features
SELECT *
FROM profile_features
JOIN (
    SELECT id AS user_id, count(DISTINCT fetched_at) AS lookups,
           count(*) FILTER (protected) > 0 AS ever_protected
    FROM profiles GROUP BY id
) USING (user_id)
