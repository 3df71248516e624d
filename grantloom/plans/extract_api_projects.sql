-- The first 30 pages of 500 project records by appl_id.
WITH recs AS (SELECT DISTINCT appl_id, project_num, core_project_num, fiscal_year, award_amount FROM search_projects),
numbered AS (SELECT row_number() OVER (ORDER BY appl_id, project_num) - 1 AS pos, * FROM recs)
SELECT CAST(pos // 500 + 1 AS INTEGER) AS page, CAST(pos % 500 AS INTEGER) AS row_in_page,
       appl_id, project_num, core_project_num, fiscal_year, award_amount
FROM numbered WHERE pos < 15000
