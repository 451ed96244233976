SELECT zone, label, round_even(sum(micros) / 1e6 / count(*) * 100, 0) / 100 AS avg_seconds
FROM labelled_passes
WHERE step = len(codes)
GROUP BY zone, label
