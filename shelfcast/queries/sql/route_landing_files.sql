SELECT file_name, coalesce(kind, 'rejected') AS kind, count(*) AS n_lines,
       coalesce(sum(strlen(line_text)), 0)::BIGINT AS n_bytes
FROM landing_lines LEFT JOIN ${file_headers} USING (file_name)
GROUP BY ALL
