SELECT source_file,
    first(source_file) OVER (PARTITION BY content ORDER BY arrived_at, source_file) AS original_file,
    len(content) AS n_lines
FROM (
    SELECT source_file, min(delivered_at) AS arrived_at, list(line ORDER BY line) AS content
    FROM schedule_lines GROUP BY source_file
)
QUALIFY source_file <> original_file
