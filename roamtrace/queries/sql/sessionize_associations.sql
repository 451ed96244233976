SELECT seq, user_id, local_time, flow_no, flow
FROM numbered_associations
