-- uses: clean_lines
SELECT
    source_file, row_pos, alternatestorecode, storecode, billdate, month,
    hour(billtime)::INT AS billhour,
    billseries, billnumber, username AS salesmanname, customercode, customername,
    productcode, productname, batch, department, promotionname,
    quantity, amount, tax, costofsale, basevalue
FROM clean_lines
