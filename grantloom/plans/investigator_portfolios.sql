-- Grants, money and outputs per investigator; lists are taken apart entry by entry.
WITH outputs AS (
  SELECT project_number AS core, 'publication' AS kind, CAST(pmid AS VARCHAR) AS key FROM publication_links
  UNION SELECT project_id, 'patent', patent_id FROM patent_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
  UNION SELECT core_project_number, 'trial', trial_id FROM trial_snapshots
    WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
),
entries AS (
  SELECT application_id, core_project_num, fy, total_cost, unnest(string_split(pi_ids, ';')) AS id,
         unnest(string_split(CASE WHEN pi_names NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN pi_names END, ';')) AS name
  FROM grant_projects WHERE pi_ids NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
listed AS (
  SELECT application_id, CASE WHEN core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN core_project_num END AS core, fy, total_cost,
         trim(replace(id, '(contact)', '')) AS pi_id, min(trim(replace(name, '(contact)', ''))) AS name
  FROM entries WHERE trim(replace(id, '(contact)', '')) <> '' GROUP BY ALL
),
led_to AS (SELECT DISTINCT pi_id, kind, key FROM listed JOIN outputs USING (core)),
people AS (SELECT pi_id, min(name) AS name, count(*) AS n_applications, count(DISTINCT core) AS n_core_projects,
  min(fy) AS first_fy, max(fy) AS last_fy, CAST(sum(total_cost) AS BIGINT) AS total_cost FROM listed GROUP BY pi_id)
SELECT p.*,
       (SELECT count(DISTINCT key) FROM led_to o WHERE o.pi_id = p.pi_id AND kind = 'publication') AS n_publications,
       (SELECT count(DISTINCT key) FROM led_to o WHERE o.pi_id = p.pi_id AND kind = 'patent') AS n_patents,
       (SELECT count(DISTINCT key) FROM led_to o WHERE o.pi_id = p.pi_id AND kind = 'trial') AS n_trials
FROM people p
