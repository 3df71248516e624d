SELECT position, appl_id, fiscal_year, project_num, award_amount
FROM (SELECT CAST(row_number() OVER (ORDER BY fiscal_year, appl_id, project_num) - 1 AS INTEGER) AS position, *
      FROM (SELECT DISTINCT appl_id, fiscal_year, project_num, award_amount
            FROM search_projects
            WHERE fiscal_year BETWEEN 2000 AND 2024 AND subproject_id IS NULL AND award_amount >= 100000))
WHERE position BETWEEN 10 AND 509
