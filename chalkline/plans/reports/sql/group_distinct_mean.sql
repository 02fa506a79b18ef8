SELECT semester, day, (sum(DISTINCT meetings) // count(DISTINCT meetings))::BIGINT AS avg_value
FROM room_days
GROUP BY semester, day
