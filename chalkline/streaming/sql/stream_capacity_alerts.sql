WITH edits AS (
    SELECT *, coalesce(op <> 'delete' AND capacity > 0 AND enrolled > capacity, false) AS is_over,
        row_number() OVER (PARTITION BY section_id ORDER BY changed_at, change_id) AS step
    FROM changes
),
runs AS (
    SELECT section_id, arg_min(change_id, step) AS change_id, min(changed_at) AS raised_at,
        max(step) + 1 AS step, max(enrolled - capacity) AS max_excess
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY section_id ORDER BY step) AS run
        FROM edits WHERE is_over
    )
    GROUP BY section_id, run
)
SELECT runs.change_id, section_id, raised_at, edits.changed_at AS cleared_at, max_excess
FROM runs LEFT JOIN edits USING (section_id, step)
