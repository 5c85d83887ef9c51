SELECT roster_name, user_id, any_value(mbti) AS mbti
FROM roster
WHERE user_id IS NOT NULL
GROUP BY roster_name, user_id
HAVING count(DISTINCT roster.mbti) = 1
