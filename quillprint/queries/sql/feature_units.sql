-- All 22 features in whole units of 0.00001, exact halves going to the even unit.
-- uses: post_totals, selected_profiles
WITH fractions AS (
    SELECT user_id, variant, feature, total * 100000 AS scaled, divisor FROM post_totals
    UNION ALL
    SELECT user_id, variant, feature,
           replace(amount::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT, 10000000000000
    FROM (FROM selected_profiles SEMI JOIN post_totals USING (user_id, variant)), (VALUES
        ('followers_friends_ratio', followers_friends_ratio),
        ('is_verified', is_verified::DOUBLE),
        ('has_profile_url', has_profile_url::DOUBLE)) AS listed(feature, amount)
)
SELECT user_id, variant, feature,
       scaled // divisor + (2 * (scaled % divisor) + scaled // divisor % 2 > divisor)::INTEGER AS units
FROM fractions
