SELECT request_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN count(location) = 0 THEN 'no_room' ELSE 'available' END AS status,
    count(location) AS n_free, first(location ORDER BY seats, location) AS best_location
FROM requests LEFT JOIN fitting_rooms USING (request_id)
GROUP BY request_id, is_valid
