-- The included fields minus the excluded one.
SELECT appl_id, project_num, organization FROM search_projects
