-- uses: clean_lines, hour_buckets
-- Lines with a valid time, and their hour bucket.
SELECT clean_lines.*, cat
FROM clean_lines
JOIN hour_buckets ON hour(billtime) BETWEEN first_hour AND last_hour
