-- Patent, trial and titled-project node rows, whole-row repeats removed.
SELECT DISTINCT * FROM (
  SELECT 'google.patent:US' || patent_id AS id, 'Patent' AS label,
         translate(patent_title, chr(13) || chr(10), '  ') AS name
  FROM patent_snapshots WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
  UNION ALL
  SELECT 'clinicaltrials:' || trial_id, 'ClinicalTrial', study
  FROM trial_snapshots WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
  UNION ALL
  SELECT 'nihreporter.project:' || CAST(application_id AS VARCHAR), 'ResearchProject', project_title
  FROM grant_projects WHERE project_title IS NOT NULL AND project_title NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
) AS nodes
