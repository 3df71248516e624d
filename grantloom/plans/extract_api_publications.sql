-- The first 20 pages of 500 publication links.
WITH pairs AS (
  SELECT DISTINCT project_number AS core_project_num, pmid FROM publication_links
  WHERE project_number IS NOT NULL AND project_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), latest AS (
  SELECT core_project_num, max(application_id) AS appl_id FROM grant_projects
  WHERE core_project_num IS NOT NULL AND core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY core_project_num
), rows AS (
  SELECT p.core_project_num, p.pmid, l.appl_id FROM pairs p JOIN latest l USING (core_project_num)
), numbered AS (
  SELECT row_number() OVER (ORDER BY appl_id, pmid, core_project_num) - 1 AS pos, * FROM rows
)
SELECT CAST(pos // 500 + 1 AS INTEGER) AS page, core_project_num, pmid, appl_id FROM numbered WHERE pos < 10000
