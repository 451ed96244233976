SELECT bucket_no, bucket, count(micros) AS n
FROM (
    VALUES
        (1, '0~5분', 0, 300),
        (2, '5~15분', 300, 900),
        (3, '15~30분', 900, 1800),
        (4, '30분 이상', 1800, 'infinity'::DOUBLE)
) AS buckets (bucket_no, bucket, low, high)
LEFT JOIN split_flows ON micros / 1e6 >= low AND micros / 1e6 < high
GROUP BY bucket_no, bucket
