SELECT year, size_bucket, n, pct FROM year_sizes
