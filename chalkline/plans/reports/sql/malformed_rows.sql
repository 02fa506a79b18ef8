SELECT line AS value, if(n_fields < 9, 'missing_field', 'bad_number') AS reason
FROM schedule
WHERE n_fields <= 9
    AND NOT coalesce(location_upper[:3] IN ('UNK', 'ARR', 'R25'), false)
    AND coalesce(loose_timing, true)
    AND (n_fields < 7 OR has_room)
    AND (enrolled IS NULL OR capacity IS NULL)
