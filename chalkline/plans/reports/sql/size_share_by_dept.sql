SELECT dept, pct, min(size_bucket) AS size_bucket FROM dept_sizes GROUP BY dept, pct
