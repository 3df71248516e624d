-- Patent, trial and publication edges as one multiset.
WITH cores AS (
  SELECT core_project_num AS core, application_id FROM grant_projects
  WHERE core_project_num IS NOT NULL AND core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT 'nihreporter.project:' || CAST(c.application_id AS VARCHAR) AS src,
       'google.patent:US' || p.patent_id AS dst, 'has_patent' AS type
FROM patent_snapshots p JOIN cores c ON c.core = p.project_id
WHERE p.snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
UNION ALL
SELECT 'nihreporter.project:' || CAST(c.application_id AS VARCHAR),
       'clinicaltrials:' || t.trial_id, 'has_clinical_trial'
FROM trial_snapshots t JOIN cores c ON c.core = t.core_project_number
WHERE t.snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
UNION ALL
SELECT 'nihreporter.project:' || CAST(c.application_id AS VARCHAR),
       'pubmed:' || CAST(l.pmid AS VARCHAR), 'has_publication'
FROM publication_links l JOIN cores c ON c.core = l.project_number
