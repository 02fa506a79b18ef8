SELECT hall, room, total, n_rows, peak FROM room_stats WHERE n_rows >= 10
