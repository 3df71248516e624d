-- Export publication nodes: one per link row.
SELECT 'pubmed:' || CAST(pmid AS VARCHAR) AS id, 'Publication' AS label FROM publication_links
