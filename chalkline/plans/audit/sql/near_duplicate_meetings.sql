-- One edit apart: the rest is equal after the first difference. The built-in distance counts bytes.
WITH folded AS (
    SELECT *, trim(regexp_replace(
        translate(course_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t]+', ' ', 'g'
    ), ' ') AS name
    FROM meetings
),
pairs AS (
    SELECT semester, location, days, time_slot, a.course_name, b.course_name AS other, a.name AS x, b.name AS y,
        coalesce(list_filter(range(1, length(x) + 2), lambda i: x[i] <> y[i])[1], 0) AS split
    FROM folded a JOIN folded b USING (semester, location, days, time_slot)
    WHERE a.course_name <> b.course_name AND abs(length(a.name) - length(b.name)) <= 1
)
SELECT semester, location, days, time_slot, course_name, count(*) AS n_twins, min(other) AS twin_name
FROM pairs
WHERE x[split + 1:] IN (y[split + 1:], y[split:]) OR x[split:] = y[split + 1:]
GROUP BY ALL
