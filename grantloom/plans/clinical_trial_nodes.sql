-- Export trial nodes: distinct (id, study) of the latest snapshot.
SELECT DISTINCT 'clinicaltrials:' || trial_id AS id, 'ClinicalTrial' AS label, study
FROM trial_snapshots
WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trial_snapshots)
