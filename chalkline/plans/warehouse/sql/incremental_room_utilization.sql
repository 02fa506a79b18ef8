WITH kept AS (
    SELECT year(make_timestamp(epoch_us(delivered_at))) AS delivered_in, hall, room, enrolled
    FROM schedule WHERE in_halls
)
SELECT batch_year::INT AS batch_year, hall, room, sum(enrolled)::BIGINT AS total, count(*) AS n_rows,
    greatest(max(enrolled), 1)::BIGINT AS peak,
    if(n_rows >= 10, total * 100 // (peak * n_rows), NULL) AS utilization
FROM (SELECT DISTINCT delivered_in AS batch_year, hall, room FROM kept)
JOIN kept USING (hall, room)
WHERE delivered_in <= batch_year
GROUP BY batch_year, hall, room
