WITH checked AS (
    SELECT *,
        CASE
            WHEN n_fields <> 9 THEN 'field_count'
            WHEN NOT regexp_full_match(coalesce(year_text, ''), '[0-9]{4}') THEN 'bad_year'
            WHEN enrolled IS NULL OR capacity IS NULL THEN 'bad_number'
        END AS reason
    FROM schedule
)
SELECT line_id, reason, season_text AS season, TRY_CAST(year_text AS INT) AS year,
    if(is_housed, hall, NULL) AS hall, if(is_housed, room, NULL) AS room,
    days, time_slot, course_num, course_name, enrolled, capacity
FROM checked WHERE reason IS NULL
UNION ALL BY NAME
SELECT line_id, reason FROM checked WHERE reason IS NOT NULL
