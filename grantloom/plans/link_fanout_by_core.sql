-- Applications, link rows and produced edges per core project number.
WITH apps AS (
  SELECT core_project_num, count(*) AS n_applications FROM grant_projects
  WHERE core_project_num IS NOT NULL AND core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  GROUP BY core_project_num
), links AS (
  SELECT project_number AS core FROM publication_links
  UNION ALL SELECT project_id FROM patent_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
  UNION ALL SELECT core_project_number FROM trial_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
), n AS (SELECT core, count(*) AS n_links FROM links GROUP BY core)
SELECT a.core_project_num, a.n_applications, coalesce(n.n_links, 0) AS n_links,
       a.n_applications * coalesce(n.n_links, 0) AS n_edges
FROM apps a LEFT JOIN n ON n.core = a.core_project_num
