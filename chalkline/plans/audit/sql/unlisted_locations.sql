-- One edit apart: the rest is equal after the first difference. The built-in distance counts bytes.
WITH lowered AS (
    SELECT location, n_sections,
        translate(hall, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS hall,
        translate(room, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS room
    FROM (
        SELECT location, hall, room, count(*) AS n_sections
        FROM scheduled ANTI JOIN rooms USING (location) GROUP BY ALL
        UNION ALL
        SELECT location, hall, room, NULL FROM inventory WHERE has_room
    )
),
pairs AS (
    SELECT a.location, a.n_sections, b.location AS listed, a.hall AS x, b.hall AS y,
        coalesce(list_filter(range(1, length(x) + 2), lambda i: x[i] <> y[i])[1], 0) AS split
    FROM lowered a LEFT JOIN lowered b ON a.room = b.room AND b.n_sections IS NULL
    WHERE a.n_sections IS NOT NULL
)
SELECT location, n_sections, count(*) FILTER (is_match) AS n_matches,
    first(listed ORDER BY x <> y, listed) FILTER (is_match) AS suggestion
FROM (SELECT *, x[split + 1:] IN (y[split + 1:], y[split:]) OR x[split:] = y[split + 1:] AS is_match FROM pairs)
GROUP BY ALL
