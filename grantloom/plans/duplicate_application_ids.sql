-- Application ids that occur on more than one project row.
SELECT application_id, count(*) AS n_rows FROM grant_projects
WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1
