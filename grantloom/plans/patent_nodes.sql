-- Export patent nodes: distinct (id, newline-flattened title) of the latest snapshot.
SELECT DISTINCT 'google.patent:US' || patent_id AS id, 'Patent' AS label,
       translate(patent_title, chr(13) || chr(10), '  ') AS name
FROM patent_snapshots
WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patent_snapshots)
