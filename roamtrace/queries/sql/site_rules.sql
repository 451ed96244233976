SELECT NULL::VARCHAR AS ignored_account, NULL::BIGINT AS attach_limit_seconds
