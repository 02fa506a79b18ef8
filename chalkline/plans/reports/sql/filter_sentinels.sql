SELECT line_id, location, days, time_slot
FROM schedule
WHERE coalesce(loose_timing AND NOT regexp_matches(location_upper, '^(UNKW|ARR|R25)'), true)
