-- uses: offer_lines, clean_bill_headers
-- Sale lines with whether their bill is marked as a new customer's.
SELECT offer_lines.*, newcustomertype IS NOT DISTINCT FROM 'NEW' AS is_new
FROM offer_lines
LEFT JOIN clean_bill_headers USING (storecode, billdate, billnumber)
