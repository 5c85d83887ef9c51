-- uses: labelled_authors, dropped_authors
SELECT roster_name, coalesce(labelled_authors.mbti, '(none)') AS mbti,
       count(*) AS listed,
       count(*) FILTER (reason = 'unavailable') AS unavailable,
       count(*) FILTER (reason = 'protected') AS protected,
       count(*) FILTER (reason = 'no_posts') AS no_posts,
       count(*) FILTER (reason IS NULL) AS kept,
       kept / listed AS kept_share
FROM (SELECT DISTINCT roster_name, user_id FROM roster WHERE user_id IS NOT NULL)
LEFT JOIN labelled_authors USING (roster_name, user_id)
LEFT JOIN dropped_authors USING (user_id)
GROUP BY 1, 2
