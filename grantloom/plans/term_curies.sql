-- Raw CURIEs of the vocabulary.
SELECT db, id, lower(db) || ':' || id AS curie FROM vocab_terms
