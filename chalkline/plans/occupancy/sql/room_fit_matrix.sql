SELECT campus, c.size_bucket AS class_bucket, r.size_bucket AS room_bucket, count(*) AS n_meetings,
    sum(greatest(seats - headcount, 0))::BIGINT AS empty_seats,
    sum(greatest(headcount - seats, 0))::BIGINT AS missing_seats
FROM meetings
JOIN rooms USING (location)
JOIN buckets c ON headcount BETWEEN c.low AND c.high
JOIN buckets r ON seats BETWEEN r.low AND r.high
WHERE headcount > 0 AND seats > 0
GROUP BY ALL
