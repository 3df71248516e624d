-- Outputs per core project, repeated for each fiscal year of its applications.
WITH outputs AS (
  SELECT project_number AS core, 'publication' AS kind, CAST(pmid AS VARCHAR) AS key FROM publication_links
  UNION SELECT project_id, 'patent', patent_id FROM patent_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
  UNION SELECT core_project_number, 'trial', trial_id FROM trial_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
),
projects AS (SELECT core_project_num AS core, fy, count(*) AS n FROM grant_projects
  WHERE core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY ALL)
SELECT core AS core_project_num, fy AS fiscal_year, n AS n_applications,
       (SELECT count(DISTINCT key) FROM outputs o WHERE o.core = p.core AND kind = 'publication') AS n_publications,
       (SELECT count(DISTINCT key) FROM outputs o WHERE o.core = p.core AND kind = 'patent') AS n_patents,
       (SELECT count(DISTINCT key) FROM outputs o WHERE o.core = p.core AND kind = 'trial') AS n_trials
FROM projects p
