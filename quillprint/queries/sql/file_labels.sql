-- One label per roster and author, from the roster files.
-- uses: read_roster_files
SELECT roster_name, user_id, any_value(mbti) AS mbti
FROM read_roster_files
GROUP BY roster_name, user_id
HAVING count(DISTINCT read_roster_files.mbti) = 1
