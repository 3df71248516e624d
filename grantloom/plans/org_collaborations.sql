-- Pairs of organisations by the publications that their grants have in common.
WITH published AS (
  SELECT DISTINCT org_name AS org, pmid FROM grant_projects JOIN publication_links ON core_project_num = project_number
  WHERE core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND org_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT a.org AS org_a, b.org AS org_b, count(*) AS n_publications
FROM published a JOIN published b ON a.pmid = b.pmid AND a.org < b.org GROUP BY a.org, b.org
