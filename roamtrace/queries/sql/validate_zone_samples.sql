SELECT sample_id, zone, status, area
FROM judged_samples
