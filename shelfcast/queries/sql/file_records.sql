-- The records of all files, with their fields by name unless the line is malformed.
WITH lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS pieces
    FROM landing_lines JOIN ${file_headers} USING (file_name)
    WHERE line_no <> 1 AND line_text NOT IN ('', header)
)
SELECT kind, file_name, line_no, names,
       array_to_string(pieces, '') <> line_text || ',' OR len(pieces) <> len(names) AS malformed,
       if(malformed, NULL,
          [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN pieces])
           AS fields
FROM lines
