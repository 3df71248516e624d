-- Node identifiers of every source key.
SELECT DISTINCT kind, key, prefix || key AS node_id FROM (
  SELECT 'project' AS kind, CAST(application_id AS VARCHAR) AS key, 'nihreporter.project:' AS prefix FROM grant_projects
  UNION ALL SELECT 'publication', CAST(pmid AS VARCHAR), 'pubmed:' FROM publication_links
  UNION ALL SELECT 'patent', patent_id, 'google.patent:US' FROM patent_snapshots
  UNION ALL SELECT 'trial', trial_id, 'clinicaltrials:' FROM trial_snapshots
) AS k
