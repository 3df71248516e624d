-- Records in CA/NY/MA, activity R01/R21, fiscal years 2015-2020.
SELECT DISTINCT appl_id, fiscal_year, project_num, activity_code, organization.org_state AS org_state
FROM search_projects
WHERE organization.org_state IN ('CA', 'NY', 'MA') AND activity_code IN ('R01', 'R21')
  AND fiscal_year IN (2015, 2016, 2017, 2018, 2019, 2020)
