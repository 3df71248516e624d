-- The abstracts, unchanged.
SELECT application_id, abstract_text, export_year, line_no FROM grant_abstracts
