-- Records 1000-1499 by award amount (NULL last), appl_id, project_num.
WITH recs AS (SELECT DISTINCT appl_id, project_num, award_amount FROM search_projects),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY award_amount ASC NULLS LAST, appl_id, project_num) - 1 AS INTEGER) AS position,
         appl_id, project_num, award_amount FROM recs
)
SELECT * FROM numbered WHERE position BETWEEN 1000 AND 1499
