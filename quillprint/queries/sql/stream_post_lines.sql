-- uses: ingest_post_lines
SELECT parsed.* EXCLUDE (line_id), line_id
FROM ingest_post_lines AS parsed JOIN post_lines USING (line_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, line_id DESC) = 1
