SELECT rank, path, n
FROM ranked_runs
WHERE length = 2 AND rank <= 5
