SELECT hall, count(*) AS n_rooms,
    min(utilization) AS min_util, first(room ORDER BY utilization, room) AS min_room,
    max(utilization) AS max_util, first(room ORDER BY utilization DESC, room) AS max_room,
    avg(utilization) AS mean_util
FROM (
    SELECT hall, room, (sum(enrolled) * 100 // (count(*) * max(capacity)))::BIGINT AS utilization
    FROM scheduled
    WHERE enrolled > 0 AND capacity > 0
    GROUP BY hall, room
    HAVING count(*) >= 10
)
GROUP BY hall
