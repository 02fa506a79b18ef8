SELECT year, size_bucket, pct FROM year_sizes ORDER BY year, pct, size_bucket
