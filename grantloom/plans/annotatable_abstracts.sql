-- The annotation gate for each abstract row.
SELECT line_no, application_id, (abstract_text IS NOT NULL AND NOT regexp_full_match(abstract_text, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]*') AND length(abstract_text) >= 10) AS ok FROM grant_abstracts
