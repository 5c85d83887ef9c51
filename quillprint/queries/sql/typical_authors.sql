-- uses: class_distances, labelled_authors
SELECT mbti, side,
       row_number() OVER (PARTITION BY mbti, side
                          ORDER BY if(side = 'typical', distance, -distance), user_id)::INTEGER AS place,
       user_id, distance
FROM (
    SELECT mbti, user_id, distance, unnest(['typical', 'outlier']) AS side
    FROM class_distances JOIN labelled_authors USING (user_id, mbti) WHERE roster_name = 'corpus'
)
QUALIFY place <= 10
