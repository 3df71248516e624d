-- Records with an investigator named like 'kin' at a 'university'.
SELECT DISTINCT appl_id, fiscal_year, project_num, organization.org_name AS org_name
FROM search_projects
WHERE len(list_filter(principal_investigators, lambda p: contains(lower(p.full_name), 'kin'))) > 0
  AND contains(lower(organization.org_name), 'university')
