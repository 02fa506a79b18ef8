WITH
-- The vocabulary that every file in the sql folders may use.
export_fields AS NOT MATERIALIZED (
    SELECT *, CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM (
        SELECT 'schedule_lines' AS origin, * FROM schedule_lines
        UNION ALL BY NAME
        SELECT 'dept_schedule_lines' AS origin, * FROM dept_schedule_lines
    )
),
all_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (f), len(f)::INT AS n_fields, f[1] AS semester_id, f[2] AS semester,
        f[3] AS location, f[4] AS days, f[5] AS time_slot, f[6] AS course_num,
        f[7] AS course_name, f[8] AS enrolled_text, f[9] AS capacity_text
    FROM export_fields WHERE origin = 'schedule_lines'
    UNION ALL BY NAME
    SELECT * EXCLUDE (f), len(f)::INT AS n_fields, f[1] AS semester_id, f[2] AS semester,
        f[3] AS course_num, f[4] AS kind, f[5] AS dept, f[6] AS location, f[7] AS days,
        f[8] AS time_slot, f[9] AS course_name, f[10] AS enrolled_text, f[11] AS capacity_text
    FROM export_fields WHERE origin = 'dept_schedule_lines'
    UNION ALL BY NAME SELECT 'sections' AS origin, * FROM sections
    UNION ALL BY NAME SELECT DISTINCT 'section_changes' AS origin, * FROM section_changes
    UNION ALL BY NAME SELECT 'rooms' AS origin, * FROM rooms
    UNION ALL BY NAME SELECT 'room_requests' AS origin, * FROM room_requests
),
described AS NOT MATERIALIZED (
    SELECT * REPLACE (
            coalesce(enrolled, TRY_CAST(regexp_extract(enrolled_text, '^[+-]?[0-9]+$') AS INT)) AS enrolled,
            coalesce(capacity, TRY_CAST(regexp_extract(capacity_text, '^[+-]?[0-9]+$') AS INT)) AS capacity
        ),
        upper(regexp_replace(location, '^[\x00-\x20]+', '')) AS location_upper,
        upper(regexp_replace(days, '^[\x00-\x20]+', '')) AS days_upper,
        upper(regexp_replace(time_slot, '^[\x00-\x20]+', '')) AS slot_upper,
        string_split(semester, ' ')[1] AS season_text,
        string_split(rtrim(semester, ' '), ' ')[2] AS year_text,
        regexp_replace(string_split(location, ' ')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hall,
        regexp_replace(string_split(location, ' ')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS room,
        coalesce(upper(room) NOT IN ('', 'ARR'), false) AS has_room,
        has_room AND location_upper[:3] NOT IN ('UNK', 'ARR', 'R25') AS is_housed,
        days_upper[:3] NOT IN ('UNK', 'ARR') AND slot_upper[:3] NOT IN ('UNK', 'ARR') AS strict_timing,
        NOT regexp_matches(days_upper, '^(UNKW|ARR)')
            AND NOT regexp_matches(slot_upper, '^(UNKW|ARR)') AS loose_timing,
        CASE
            WHEN NOT contains(days, '-') THEN days
            WHEN length(days) >= 3 AND strpos('MTWRFSU', days[1]) BETWEEN 1 AND strpos('MTWRFSU', days[3])
                THEN array_slice('MTWRFSU', strpos('MTWRFSU', days[1]), strpos('MTWRFSU', days[3]))
            ELSE ''
        END AS day_letters,
        CASE
            WHEN regexp_full_match(days, '[MTWRFSU]+|[MTWRFSU]-[MTWRFSU]')
                THEN list_sort(list_distinct(regexp_extract_all(day_letters, '.')))
            ELSE []
        END AS weekdays,
        TRY_CAST(time_slot[1:2] AS INT) * 60 + TRY_CAST(time_slot[4:5] AS INT) AS start_minute,
        TRY_CAST(time_slot[7:8] AS INT) * 60 + TRY_CAST(time_slot[10:11] AS INT) AS end_minute,
        regexp_full_match(time_slot, '[0-9]{2}:[0-5][0-9]-[0-9]{2}:[0-5][0-9]')
            AND start_minute < end_minute AND end_minute < 1440 AS is_timed
    FROM all_rows
),
buckets (size_bucket, low, high) AS (
    VALUES ('000-019', 0, 19), ('020-059', 20, 59), ('060-099', 60, 99), ('100-139', 100, 139),
        ('140-179', 140, 179), ('180-219', 180, 219), ('220-Inf', 220, 9223372036854775807)
),
week (weekday) AS (VALUES ('M'), ('T'), ('W'), ('R'), ('F'), ('S'), ('U')),

-- The exports, and the lines that each report keeps.
schedule AS (
    SELECT *,
        n_fields BETWEEN 7 AND 9 AND has_room AND loose_timing
            AND NOT regexp_matches(location_upper, '^(UNKW|ARR|R25)') AS in_rooms,
        n_fields BETWEEN 7 AND 9 AND is_housed AND strict_timing AS in_slots,
        n_fields = 9 AND is_housed AND loose_timing AND capacity IS NOT NULL
            AND coalesce(enrolled <> 0, false) AS in_halls,
        n_fields BETWEEN 8 AND 9 AND has_room AND strict_timing AND year_text IS NOT NULL
            AND location_upper[:3] NOT IN ('UNK', 'ARR') AND coalesce(enrolled >= 0, false) AS in_years
    FROM described WHERE origin = 'schedule_lines'
),
dept_schedule AS (
    SELECT *,
        n_fields BETWEEN 10 AND 11 AND has_room AND strict_timing
            AND location_upper[:3] NOT IN ('UNK', 'ARR') AND coalesce(enrolled >= 0, false) AS in_depts
    FROM described WHERE origin = 'dept_schedule_lines'
),
meeting_days AS (
    SELECT *, unnest(regexp_extract_all(day_letters, '(?s).')) AS day
    FROM (
        SELECT DISTINCT semester, location, days, time_slot, course_name, season_text, day_letters, in_slots
        FROM schedule WHERE in_rooms
    )
),
room_days AS (SELECT semester, day, location, count(*) AS meetings FROM meeting_days GROUP BY ALL),
season_slots AS (
    SELECT season_text AS season, time_slot, count(*) AS meetings
    FROM meeting_days WHERE in_slots AND time_slot <> '' GROUP BY ALL
),
room_stats AS (
    SELECT *, total * 100 // (peak * n_rows) AS utilization
    FROM (
        SELECT hall, room, sum(enrolled)::BIGINT AS total, count(*) AS n_rows,
            greatest(max(enrolled), 1)::BIGINT AS peak
        FROM schedule WHERE in_halls GROUP BY ALL
    )
),
dept_sizes AS (
    SELECT dept, size_bucket, count(*) AS n,
        (count(*) * 100 // sum(count(*)) OVER (PARTITION BY dept))::BIGINT AS pct
    FROM dept_schedule JOIN buckets ON if(enrolled = 0, 220, enrolled) BETWEEN low AND high
    WHERE in_depts GROUP BY dept, size_bucket
),
year_sizes AS (
    SELECT year_text AS year, size_bucket, count(*) AS n,
        (count(*) * 100 // sum(count(*)) OVER (PARTITION BY year_text))::BIGINT AS pct
    FROM schedule JOIN buckets ON if(enrolled = 0, 220, enrolled) BETWEEN low AND high
    WHERE in_years GROUP BY year_text, size_bucket
),

-- The published sections, their meetings and their bookings.
scheduled AS (
    SELECT section_id, semester, dept, location, days, time_slot, course_num, course_name, enrolled,
        capacity, hall, room, weekdays, is_timed, start_minute, end_minute
    FROM described
    WHERE origin = 'sections' AND is_housed AND strict_timing
        AND semester IS NOT NULL AND course_name IS NOT NULL
),
meetings AS (
    SELECT semester, location, days, time_slot, course_name, hall, room, weekdays, is_timed,
        start_minute, end_minute, coalesce(sum(enrolled) FILTER (enrolled > 0), 0)::BIGINT AS headcount
    FROM scheduled GROUP BY ALL
),
bookings AS (
    SELECT DISTINCT semester, location, unnest(weekdays) AS weekday, time_slot, course_name, hall, room,
        start_minute, end_minute
    FROM meetings WHERE is_timed
),
inventory AS (
    SELECT location, campus, seats, hall, room, has_room FROM described WHERE origin = 'rooms'
),

-- The feed of edits.
changes AS (SELECT DISTINCT * FROM section_changes),
latest_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY section_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_sections AS (
    SELECT * FROM sections WHERE section_id NOT IN (SELECT section_id FROM changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at), change_id AS last_change_id
    FROM latest_changes WHERE op <> 'delete'
),

-- Room requests and every room that would suit them.
requests AS (
    SELECT request_id, semester, campus, weekdays, start_minute, end_minute, seats_needed,
        coalesce(semester IS NOT NULL AND campus IS NOT NULL AND len(weekdays) > 0 AND is_timed
            AND seats_needed > 0, false) AS is_valid
    FROM described WHERE origin = 'room_requests'
),
fitting_rooms AS (
    SELECT q.request_id, r.location, r.seats, r.seats - q.seats_needed AS spare_seats
    FROM requests q
    JOIN rooms r ON q.is_valid AND r.campus = q.campus AND r.seats >= q.seats_needed
    ANTI JOIN bookings b
        ON b.semester = q.semester AND b.location = r.location AND list_contains(q.weekdays, b.weekday)
        AND b.start_minute < q.end_minute AND q.start_minute < b.end_minute
)
