SELECT hall, room, printf('%04d', total) AS total, printf('%04d', n_rows) AS n_rows,
    printf('%04d', peak) AS peak, printf('%04d', utilization) AS utilization
FROM room_stats
