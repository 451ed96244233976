-- The clean events under a zone model that places every event, wherever that may be.
SELECT *, 'somewhere' AS zone
FROM flagged_events
WHERE NOT removed
