SELECT semester, day, meetings, min(location) AS location FROM room_days GROUP BY ALL
