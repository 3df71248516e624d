-- Records starting 2015-2019 with awards of 200,000 to 800,000.
SELECT DISTINCT appl_id, fiscal_year, project_num, project_start_date, award_amount FROM search_projects
WHERE CAST(timezone('UTC', project_start_date) AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'
  AND award_amount BETWEEN 200000 AND 800000
