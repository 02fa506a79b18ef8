SELECT semester, day,
    min(meetings) AS min_value, first(location ORDER BY meetings, location) AS min_label,
    max(meetings) AS max_value, first(location ORDER BY meetings DESC, location) AS max_label
FROM room_days
GROUP BY semester, day
