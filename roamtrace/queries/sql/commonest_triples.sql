SELECT rank, path, n
FROM ranked_runs
WHERE length = 3 AND rank <= 5
