-- uses: latest_posts, flatten_posts, ingest_post_lines
SELECT * EXCLUDE (fetched_at, line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER (PARTITION BY post_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT flatten_posts.*, fetched_at FROM flatten_posts JOIN latest_posts ON id = post_id
    UNION ALL BY NAME
    SELECT ingest_post_lines.*, fetched_at FROM ingest_post_lines JOIN post_lines USING (line_id)
)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, line_id DESC NULLS LAST) = 1
