-- Link rows whose usable core number matches no application.
WITH links AS (
  SELECT 'publication' AS kind, project_number AS core FROM publication_links
  UNION ALL SELECT 'patent', project_id FROM patent_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
  UNION ALL SELECT 'trial', core_project_number FROM trial_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
)
SELECT kind, core AS core_number, count(*) AS n_rows FROM links
WHERE core IS NOT NULL AND core NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND core NOT IN (SELECT core_project_num FROM grant_projects
                   WHERE core_project_num IS NOT NULL AND core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
GROUP BY kind, core
