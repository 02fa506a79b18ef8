SELECT dept, size_bucket, n, pct FROM dept_sizes
