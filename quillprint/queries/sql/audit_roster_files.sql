-- uses: roster_file_entries
SELECT file_name, roster_name,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'bad_extension'
            WHEN json_type(CASE WHEN json_valid(content) THEN content END) IS DISTINCT FROM 'OBJECT'
                OR NOT all_objects THEN 'bad_format'
            WHEN with_id < listed THEN 'bad_id'
            ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(listed, 0), NULL) AS entries
FROM roster_files
LEFT JOIN (
    SELECT file_name, count(*) AS listed, count(user_id) AS with_id, bool_and(is_object) AS all_objects
    FROM roster_file_entries GROUP BY file_name
) USING (file_name)
