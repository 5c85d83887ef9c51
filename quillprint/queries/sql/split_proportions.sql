-- uses: read_roster_files
WITH sizes AS (
    SELECT label AS mbti, count(*) AS n, sum(count(*)) OVER () AS everyone,
           (21 * everyone + 99) // 100 AS test_places,
           (24 * (everyone - test_places) + 99) // 100 AS validation_places
    FROM (SELECT any_value(mbti) AS label FROM read_roster_files WHERE roster_name = 'corpus'
          GROUP BY user_id HAVING count(DISTINCT mbti) = 1)
    GROUP BY label
), tested AS (
    SELECT *, n * test_places // everyone + (
        row_number() OVER (ORDER BY n * test_places % everyone DESC, mbti)
        <= test_places - sum(n * test_places // everyone) OVER ())::INTEGER AS test
    FROM sizes
), validated AS (
    SELECT *, claim // rest + (
        row_number() OVER (ORDER BY claim % rest DESC, mbti)
        <= validation_places - sum(claim // rest) OVER ())::INTEGER AS validation
    FROM (SELECT *, (n - test) * validation_places AS claim,
                 greatest(everyone - test_places, 1) AS rest FROM tested)
)
SELECT mbti, split, members::BIGINT AS authors, members / n AS label_share,
       sum(members) OVER (PARTITION BY split) / everyone AS overall_share
FROM validated, (VALUES ('train', n - test - validation), ('validation', validation), ('test', test))
    AS parts(split, members)
