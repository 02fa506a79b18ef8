SELECT year, size_bucket, pct FROM year_sizes
