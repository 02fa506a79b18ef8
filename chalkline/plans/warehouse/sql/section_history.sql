WITH states AS (
    SELECT section_id, NULL AS valid_from, [location, days, time_slot] AS state FROM sections
    UNION ALL
    SELECT section_id, changed_at, if(op = 'delete', NULL, [location, days, time_slot])
    FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY section_id, changed_at)
),
turns AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY section_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY section_id ORDER BY valid_from NULLS FIRST)
    )
)
SELECT section_id,
    (row_number() OVER (PARTITION BY section_id ORDER BY valid_from NULLS FIRST))::INT AS version,
    state[1] AS location, state[2] AS days, state[3] AS time_slot, valid_from, valid_to
FROM turns
WHERE state IS NOT NULL
