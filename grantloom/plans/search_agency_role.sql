-- Records funded by CA or AI.
SELECT DISTINCT appl_id, fiscal_year, project_num, agency_ic_admin.code AS admin_code FROM search_projects
WHERE len(list_filter(agency_ic_fundings, lambda f: f.code IN ('CA', 'AI'))) > 0
