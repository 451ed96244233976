SELECT seq, user_id, local_time, kept
FROM judged_associations
