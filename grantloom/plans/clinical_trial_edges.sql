-- has_clinical_trial edges: latest trial snapshot rows fanned out to every application of the core.
WITH cores AS (
  SELECT core_project_num AS core, application_id FROM grant_projects
  WHERE core_project_num IS NOT NULL AND core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT 'nihreporter.project:' || CAST(c.application_id AS VARCHAR) AS src,
       'clinicaltrials:' || t.trial_id AS dst,
       'has_clinical_trial' AS type
FROM trial_snapshots t JOIN cores c ON c.core = t.core_project_number
WHERE t.snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
