-- uses: clean_lines, clean_bill_headers
SELECT
    line.source_file, line.row_pos, storecode, billdate, billnumber, line.customercode, line.amount,
    header.newcustomertype,
    header.amount AS bill_amount
FROM clean_lines AS line
LEFT JOIN clean_bill_headers AS header USING (storecode, billdate, billnumber)
WHERE billseries = 'SC'
