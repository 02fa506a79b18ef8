SELECT line_id, enrolled, size_bucket
FROM schedule JOIN buckets ON if(enrolled = 0, 220, enrolled) BETWEEN low AND high
WHERE in_years
