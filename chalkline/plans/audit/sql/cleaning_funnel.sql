WITH lines AS (
    SELECT unnest([
        {'report': 'room_usage_by_semester_day', 'fewest': 7, 'most': 9, 'place': 'UNKW|ARR|R25', 'time': 'UNKW|ARR'},
        {'report': 'slot_usage_by_season', 'fewest': 7, 'most': 9, 'place': 'UNK|ARR|R25', 'time': 'UNK|ARR'},
        {'report': 'utilization_by_hall', 'fewest': 9, 'most': 9, 'place': 'UNK|ARR|R25', 'time': 'UNKW|ARR'},
        {'report': 'size_share_by_year', 'fewest': 8, 'most': 9, 'place': 'UNK|ARR', 'time': 'UNK|ARR'}
    ]) AS r, *
    FROM schedule
    UNION ALL BY NAME
    SELECT {'report': 'size_share_by_dept', 'fewest': 10, 'most': 11, 'place': 'UNK|ARR', 'time': 'UNK|ARR'} AS r, *
    FROM dept_schedule
)
SELECT r.report,
    CASE
        WHEN n_fields NOT BETWEEN r.fewest AND r.most THEN 'field_count'
        WHEN list_has_any(string_split(r.place, '|'), [location_upper[:3], location_upper[:4]])
            OR list_has_any(string_split(r.time, '|'), [days_upper[:3], days_upper[:4], slot_upper[:3], slot_upper[:4]])
            THEN 'placeholder'
        WHEN NOT has_room THEN 'no_room'
        WHEN r.report = 'utilization_by_hall' AND (enrolled IS NULL OR capacity IS NULL) THEN 'bad_number'
        WHEN r.report = 'utilization_by_hall' AND enrolled = 0 THEN 'enrollment'
        WHEN r.report LIKE 'size%' AND enrolled IS NULL THEN 'bad_number'
        WHEN r.report LIKE 'size%' AND enrolled < 0 THEN 'enrollment'
        WHEN r.report = 'size_share_by_year' AND year_text IS NULL THEN 'no_year'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_lines
FROM lines
GROUP BY ALL
