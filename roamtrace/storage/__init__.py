"""Storage utilities: scratch tables, overwritable outputs and versioned snapshots."""
