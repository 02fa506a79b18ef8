WITH states AS (
    SELECT section_id, hall, room, is_housed AND op IS DISTINCT FROM 'delete' AS housed,
        row_number() OVER (PARTITION BY section_id ORDER BY changed_at NULLS FIRST, change_id) AS step
    FROM described
    WHERE origin IN ('sections', 'section_changes')
)
SELECT a.hall AS from_hall, b.hall AS to_hall, count(*) AS n_moves,
    count(DISTINCT a.section_id) AS n_sections
FROM states a JOIN states b ON a.section_id = b.section_id AND b.step = a.step + 1
WHERE a.housed AND b.housed AND (a.hall <> b.hall OR a.room <> b.room)
GROUP BY ALL
