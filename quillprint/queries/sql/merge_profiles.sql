-- uses: latest_profiles, profile_features, ingest_profile_lines
SELECT * EXCLUDE (fetched_at, line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER (PARTITION BY user_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT profile_features.*, fetched_at FROM profile_features JOIN latest_profiles ON id = user_id
    UNION ALL BY NAME
    SELECT parsed.*, fetched_at FROM ingest_profile_lines AS parsed JOIN profile_lines USING (line_id)
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, line_id DESC NULLS LAST) = 1
