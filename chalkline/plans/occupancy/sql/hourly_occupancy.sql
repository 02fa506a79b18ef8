SELECT semester, hall, weekday, (minute // 60)::INT AS clock_hour,
    count(*) FILTER (minute = start_minute OR minute % 60 = 0) AS n_bookings,
    count(DISTINCT room) AS n_rooms, count(*) AS class_minutes
FROM (SELECT *, unnest(range(start_minute, end_minute)) AS minute FROM bookings)
GROUP BY ALL
