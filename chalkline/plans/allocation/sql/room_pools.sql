WITH RECURSIVE uses AS (
    SELECT DISTINCT semester, course_num, location FROM scheduled SEMI JOIN rooms USING (location)
),
links AS (
    SELECT DISTINCT semester, a.location, b.location AS other FROM uses a JOIN uses b USING (semester, course_num)
),
reach AS (
    SELECT semester, location AS origin, location FROM uses
    UNION
    SELECT semester, origin, other FROM reach JOIN links USING (semester, location)
)
SELECT semester, origin AS location, min(reach.location) AS pool, count(*) AS pool_size
FROM reach
GROUP BY semester, origin
