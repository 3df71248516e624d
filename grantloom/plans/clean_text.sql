-- Titles with LF, CR and quotes escaped, then stripped.
SELECT application_id,
       regexp_replace(replace(replace(replace(project_title, chr(10), '\n'), chr(13), '\r'), '''', '\'''),
                      '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]+$', '', 'g') AS cleaned
FROM grant_projects
