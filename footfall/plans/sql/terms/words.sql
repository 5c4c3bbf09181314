SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
FROM (SELECT *, row_number() OVER () AS line_no FROM text_lines)
