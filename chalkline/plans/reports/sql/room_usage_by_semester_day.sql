SELECT semester, day,
    min(meetings) AS min_meetings, first(location ORDER BY meetings, location) AS min_room,
    max(meetings) AS max_meetings, first(location ORDER BY meetings DESC, location) AS max_room,
    (sum(DISTINCT meetings) // count(DISTINCT meetings))::BIGINT AS avg_meetings
FROM room_days
GROUP BY semester, day
