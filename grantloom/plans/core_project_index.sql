-- Applications of each usable core project number.
SELECT core_project_num,
       list_sort(list(application_id)) AS application_ids,
       max(application_id) AS latest_application_id,
       CAST(count(*) AS INTEGER) AS n_applications
FROM grant_projects
WHERE core_project_num IS NOT NULL AND core_project_num NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY core_project_num
