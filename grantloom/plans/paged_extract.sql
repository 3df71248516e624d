-- The first 30 pages of 500 projects by application id.
SELECT CAST(pos // 500 + 1 AS INTEGER) AS page, CAST(pos % 500 AS INTEGER) AS row_in_page, application_id
FROM (SELECT application_id, row_number() OVER (ORDER BY application_id) - 1 AS pos FROM grant_projects) AS r
WHERE pos < 15000
