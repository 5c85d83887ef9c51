-- uses: latest_profiles
SELECT id AS user_id,
       coalesce(description, '') AS description,
       CASE WHEN followers_count IS NULL OR friends_count IS NULL THEN 0
            WHEN followers_count = 0 THEN friends_count
            ELSE friends_count / followers_count END AS followers_friends_ratio,
       coalesce(verified, false) AS is_verified,
       coalesce(url != '', false) AS has_profile_url,
       coalesce(protected, false) AS protected,
       followers_count IS NULL OR friends_count IS NULL OR verified IS NULL AS is_malformed
FROM latest_profiles
