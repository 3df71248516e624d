-- Abstracts with each line feed written as backslash-n.
SELECT line_no, replace(abstract_text, chr(10), '\n') AS escaped FROM grant_abstracts
