SELECT NULL::VARCHAR AS ignored_account, 3600::BIGINT AS attach_limit_seconds
