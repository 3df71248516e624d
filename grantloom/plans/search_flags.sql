-- Inactive, non-subproject records with several investigators.
SELECT DISTINCT appl_id, fiscal_year, project_num, CAST(len(principal_investigators) AS INTEGER) AS n_pis
FROM search_projects
WHERE is_active = false AND subproject_id IS NULL AND len(principal_investigators) > 1
