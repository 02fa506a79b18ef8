SELECT 'room_usage_by_semester_day' AS report, row_number() OVER (ORDER BY semester, day) AS line_no,
    printf('%s~%s%s%04d~%s~%04d~%s~%04d', semester, day, chr(9),
        min(meetings), first(location ORDER BY meetings, location),
        max(meetings), first(location ORDER BY meetings DESC, location),
        (sum(DISTINCT meetings) // count(DISTINCT meetings))::BIGINT) AS line
FROM room_days GROUP BY semester, day
UNION ALL
SELECT 'slot_usage_by_season', row_number() OVER (ORDER BY season),
    printf('%s%s%04d~%s~%04d~%s~%04d', season, chr(9),
        min(meetings), first(time_slot ORDER BY meetings, time_slot),
        max(meetings), first(time_slot ORDER BY meetings DESC, time_slot),
        (sum(DISTINCT meetings) // count(DISTINCT meetings))::BIGINT)
FROM season_slots GROUP BY season
UNION ALL
SELECT 'utilization_by_hall', row_number() OVER (ORDER BY hall),
    printf('%s%s%04d_%s_%04d_%s_%04d', hall, chr(9),
        min(utilization), first(room ORDER BY utilization, room),
        max(utilization), first(room ORDER BY utilization DESC, room),
        (sum(DISTINCT utilization) // count(DISTINCT utilization))::BIGINT)
FROM room_stats WHERE n_rows >= 10 GROUP BY hall
UNION ALL
SELECT 'size_share_by_dept', row_number() OVER (ORDER BY dept, pct),
    printf('%s~%03d%s%s', dept, pct, chr(9), min(size_bucket))
FROM dept_sizes GROUP BY dept, pct
UNION ALL
SELECT 'size_share_by_year', row_number() OVER (ORDER BY year, pct, size_bucket),
    printf('%s~%s%s%03d', year, size_bucket, chr(9), pct)
FROM year_sizes
