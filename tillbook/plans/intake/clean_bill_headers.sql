-- uses: valid_headers
SELECT storecode, billdate, billnumber, customercode, newcustomertype, amount, source_file, row_pos
FROM valid_headers
QUALIFY row_number() OVER (
    PARTITION BY storecode, billdate, billnumber ORDER BY source_file, row_pos
) = 1
