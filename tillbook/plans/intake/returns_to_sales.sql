-- uses: clean_lines, sale_lines
SELECT
    back.source_file, back.row_pos, back.billdate, back.amount,
    sale.source_file AS sale_file,
    sale.row_pos AS sale_pos,
    sale.billdate AS sale_date,
    sale.amount AS sale_amount,
    (back.billdate - sale.billdate)::INT AS days_after
FROM clean_lines AS back
LEFT JOIN sale_lines AS sale
    ON sale.alternatestorecode = back.alternatestorecode
    AND sale.customercode = back.customercode
    AND sale.productcode = back.productcode
    AND sale.billdate <= back.billdate
    AND sale.customercode <> 1
WHERE back.billseries = 'SR'
QUALIFY row_number() OVER (
    PARTITION BY back.source_file, back.row_pos
    ORDER BY sale.billdate DESC, sale.source_file DESC, sale.row_pos DESC
) = 1
