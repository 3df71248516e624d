-- Titled projects left-joined to usable abstract rows.
SELECT p.application_id, p.project_title, a.abstract_text, a.line_no
FROM grant_projects p
LEFT JOIN (SELECT * FROM grant_abstracts WHERE abstract_text IS NOT NULL AND abstract_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) a
  ON a.application_id = p.application_id
WHERE p.project_title IS NOT NULL AND p.project_title NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
