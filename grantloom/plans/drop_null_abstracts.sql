-- Abstract rows with usable text.
SELECT application_id, abstract_text, line_no FROM grant_abstracts
WHERE abstract_text IS NOT NULL AND abstract_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
