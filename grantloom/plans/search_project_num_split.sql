-- Records with project number parts R01 / CA / 05.
SELECT DISTINCT appl_id, fiscal_year, project_num FROM search_projects
WHERE project_num_split.activity_code = 'R01' AND project_num_split.ic_code = 'CA'
  AND project_num_split.support_year = '05'
