WITH RECURSIVE links AS (
    SELECT DISTINCT a.course_num, b.course_num AS other
    FROM scheduled a JOIN scheduled b USING (semester, location, days, time_slot, course_name)
    WHERE a.course_num IS NOT NULL AND b.course_num IS NOT NULL
),
reach AS (
    SELECT course_num AS origin, course_num FROM links
    UNION
    SELECT origin, other FROM reach JOIN links USING (course_num)
)
SELECT origin AS course_num, min(reach.course_num) AS family, count(*) AS family_size
FROM reach
GROUP BY origin
