-- Top 25 organisations by distinct patents linked to their titled grants.
WITH pairs AS (
  SELECT DISTINCT g.org_name, p.patent_id
  FROM patent_snapshots p
  JOIN grant_projects g ON g.core_project_num = p.project_id
  WHERE p.snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
    AND g.project_title IS NOT NULL AND g.project_title NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND g.core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND g.org_name IS NOT NULL AND g.org_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), counts AS (SELECT org_name, count(*) AS n_patents FROM pairs GROUP BY org_name)
SELECT CAST(row_number() OVER (ORDER BY n_patents DESC, org_name) AS INTEGER) AS rank, org_name, n_patents
FROM counts ORDER BY n_patents DESC, org_name LIMIT 25
