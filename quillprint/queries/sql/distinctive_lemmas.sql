-- uses: labelled_authors, retained_posts, word_uses
WITH training_posts AS (
    SELECT * FROM retained_posts JOIN labelled_authors USING (user_id) WHERE roster_name = 'corpus'
), sizes AS (
    SELECT mbti, count(DISTINCT user_id) AS members,
           greatest(sum(count(DISTINCT user_id)) OVER () - members, 1) AS strangers
    FROM training_posts GROUP BY mbti
), uses AS (
    SELECT mbti, lemma, count(DISTINCT user_id) AS authors,
           sum(count(DISTINCT user_id)) OVER (PARTITION BY lemma) - authors AS elsewhere
    FROM training_posts JOIN word_uses USING (post_id) GROUP BY mbti, lemma
)
SELECT mbti,
       row_number() OVER (PARTITION BY mbti
                          ORDER BY authors * strangers - elsewhere * members DESC, lemma)::INTEGER AS place,
       lemma, authors, authors / members AS inside_share, elsewhere / strangers AS outside_share
FROM uses JOIN sizes USING (mbti)
QUALIFY place <= 20
