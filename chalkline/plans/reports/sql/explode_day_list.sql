SELECT semester, location, days, time_slot, course_name, day
FROM meeting_days
WHERE NOT contains(days, '-')
