-- Landed files and bytes per kind.
WITH catalog AS (
  SELECT kind, CAST(regexp_extract(base, pattern, 1) AS BIGINT) AS key, path, size_bytes AS size
  FROM (SELECT path, size_bytes, regexp_extract(path, '([^/]*)$', 1) AS base FROM landing_files) AS f
  JOIN (VALUES ('projects', '^RePORTER_PRJ_C_FY(\d{4})\.zip$'),
               ('abstracts', '^RePORTER_PRJABS_C_FY(\d{4})\.zip$'),
               ('publinks', '^RePORTER_PUBLINK_C_(\d{4})\.zip$'),
               ('patents', '^Patents_(\d+)\.csv$'),
               ('trials', '^ClinicalStudies_(\d+)\.csv$')) AS p(kind, pattern)
    ON regexp_matches(base, pattern)
)
SELECT kind, count(*) AS n_files, CAST(sum(size) AS BIGINT) AS total_bytes FROM catalog GROUP BY kind
