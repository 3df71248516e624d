-- Records of 2018-2020 administered by CA or GM, awards 250,000-1,000,000, not subprojects.
SELECT DISTINCT appl_id, fiscal_year, project_num, award_amount FROM search_projects
WHERE fiscal_year IN (2018, 2019, 2020) AND agency_ic_admin.code IN ('CA', 'GM')
  AND award_amount BETWEEN 250000 AND 1000000 AND subproject_id IS NULL
