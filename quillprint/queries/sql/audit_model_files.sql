-- uses: feature_names, model_file_lines
WITH checked AS (
    SELECT file_name, model_order, headings, cells[list_position(headings, 'mbti')] AS label,
           len(cells) = len(headings) AND list_bool_and(list_transform(cells, lambda cell, i: CASE
               WHEN headings[i] = 'mbti' THEN cell != ''
               ELSE regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) END)) AS is_sound
    FROM model_file_lines
), per_file AS (
    SELECT file_name,
           list_sort(any_value(headings))
               = (SELECT list_sort(list(feature) || ['mbti']) FROM feature_names) AS header_fits,
           count(*) FILTER (model_order >= 0) AS n_rows,
           count(*) FILTER (model_order >= 0 AND is_sound) AS n_sound,
           count(DISTINCT label) FILTER (model_order >= 0) AS n_labels
    FROM checked GROUP BY file_name
)
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.tsv') THEN 'bad_extension'
            WHEN header_fits IS NOT TRUE THEN 'bad_header'
            WHEN n_rows = 0 THEN 'no_rows'
            WHEN n_sound < n_rows THEN 'bad_value'
            WHEN n_labels < n_rows THEN 'repeated_label'
            ELSE 'ok' END AS status,
       if(status = 'ok', n_rows, NULL) AS labels
FROM model_files LEFT JOIN per_file USING (file_name)
