-- Records sharing a spending category with 12, 57, 200.
SELECT DISTINCT appl_id, fiscal_year, project_num,
       CAST(len(list_distinct(list_intersect(spending_categories, [12, 57, 200]))) AS INTEGER) AS n_shared
FROM search_projects
WHERE list_has_any(spending_categories, [12, 57, 200])
