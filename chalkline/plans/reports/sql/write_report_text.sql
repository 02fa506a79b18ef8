SELECT row_number() OVER (ORDER BY semester, day) AS line_no,
    printf('%s~%s%s%04d~%s~%04d~%s~%04d', semester, day, chr(9),
        min(meetings), first(location ORDER BY meetings, location),
        max(meetings), first(location ORDER BY meetings DESC, location),
        (sum(DISTINCT meetings) // count(DISTINCT meetings))::BIGINT) AS line
FROM room_days
GROUP BY semester, day
