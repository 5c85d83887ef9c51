-- The cells of each non-empty line of a model file, beside those of its header.
SELECT file_name, line_number::INTEGER - 2 AS model_order,
       string_split(line, chr(9))[2:] AS cells, string_split(lines[1], chr(9))[2:] AS headings
FROM (SELECT file_name, list_filter(string_split_regex(content, '\r?\n'), lambda l: l != '') AS lines
      FROM model_files),
     unnest(lines) WITH ORDINALITY AS numbered(line, line_number)
