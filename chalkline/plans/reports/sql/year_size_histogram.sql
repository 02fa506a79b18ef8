SELECT year, size_bucket, n FROM year_sizes
