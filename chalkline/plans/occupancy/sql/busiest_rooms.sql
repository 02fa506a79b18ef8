SELECT campus, calendar_year,
    (row_number() OVER (PARTITION BY campus, calendar_year ORDER BY count(*) DESC, location))::INT AS place,
    location, count(*) AS n_bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY campus, calendar_year) AS share
FROM bookings JOIN rooms USING (location) JOIN semesters USING (semester)
GROUP BY campus, calendar_year, location
QUALIFY place <= 5
