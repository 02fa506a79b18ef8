WITH shares AS (
    SELECT dept, calendar_year, size_bucket, count(*) FILTER (enrolled BETWEEN low AND high) AS n,
        avg((enrolled BETWEEN low AND high)::INT) AS share
    FROM (SELECT *, unnest((SELECT list(size_bucket) FROM buckets)) AS size_bucket FROM scheduled)
    JOIN buckets USING (size_bucket)
    JOIN semesters USING (semester)
    WHERE dept IS NOT NULL AND enrolled >= 0
    GROUP BY ALL
)
SELECT s.*, s.share - p.share AS share_change
FROM shares s
LEFT JOIN shares p
    ON p.dept = s.dept AND p.size_bucket = s.size_bucket AND p.calendar_year = s.calendar_year - 1
