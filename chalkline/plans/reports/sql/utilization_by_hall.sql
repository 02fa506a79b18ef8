SELECT hall,
    min(utilization) AS min_util, first(room ORDER BY utilization, room) AS min_room,
    max(utilization) AS max_util, first(room ORDER BY utilization DESC, room) AS max_room,
    (sum(DISTINCT utilization) // count(DISTINCT utilization))::BIGINT AS avg_util
FROM room_stats
WHERE n_rows >= 10
GROUP BY hall
