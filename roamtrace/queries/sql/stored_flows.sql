-- The visits that the statistics are about.
SELECT *
FROM flow_archive
