-- uses: roster_file_entries, audit_roster_files
SELECT * EXCLUDE (is_object)
FROM roster_file_entries
WHERE file_name IN (SELECT file_name FROM audit_roster_files WHERE status = 'ok')
