SELECT roster_name, user_id,
       count(*) AS listings,
       count(*) > 1 AS is_repeated,
       count(DISTINCT mbti) > 1 AS has_conflict,
       roster_name IN ('corpus', 'gold') AND count(mbti) = 0 AS lacks_label,
       count(*) FILTER (NOT regexp_full_match(mbti, '[EI][NS][FT][JP]')) > 0 AS has_unknown_label,
       roster_name = 'gold' AND bool_or(is_trained_on IS NOT NULL) AS is_leaked
FROM roster
LEFT JOIN (
    SELECT DISTINCT user_id, true AS is_trained_on FROM roster WHERE roster_name = 'corpus'
) USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY roster_name, user_id
HAVING is_repeated OR has_conflict OR lacks_label OR has_unknown_label OR is_leaked
