-- uses: clean_bill_headers
SELECT * EXCLUDE (source_file, row_pos)
FROM clean_bill_headers
NATURAL JOIN (
    SELECT storecode, billdate, billnumber, count(*) AS copies FROM valid_headers GROUP BY ALL
)
