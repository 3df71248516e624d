-- Per record: list sizes and the source of the first title annotation's first match.
SELECT application_id, CAST(len(title_annotations) AS INTEGER) AS n_title,
       CAST(len(abstract_annotations) AS INTEGER) AS n_abstract,
       title_annotations[1].matches[1].term.db AS first_db
FROM annotator_records
