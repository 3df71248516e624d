-- Patent titles with each LF and each CR replaced by one space.
SELECT snapshot_epoch, line_no, translate(patent_title, chr(13) || chr(10), '  ') AS title_flat
FROM patent_snapshots
