SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY seats, location))::INT AS choice,
    location, spare_seats
FROM fitting_rooms
QUALIFY choice <= 3
