-- Why each abstract row is or is not annotated.
WITH titled AS (
  SELECT application_id, bool_or(project_title IS NOT NULL AND project_title NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS titled
  FROM grant_projects GROUP BY application_id
)
SELECT a.line_no, a.application_id,
       CASE WHEN t.titled IS NULL THEN 'orphan'
            WHEN NOT t.titled THEN 'untitled'
            WHEN a.abstract_text IS NULL OR a.abstract_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'null'
            WHEN regexp_full_match(a.abstract_text, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]*') THEN 'blank'
            WHEN length(a.abstract_text) < 10 THEN 'short'
            ELSE 'ok' END AS reason
FROM grant_abstracts a LEFT JOIN titled t ON t.application_id = a.application_id
