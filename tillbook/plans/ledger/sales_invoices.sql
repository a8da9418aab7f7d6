-- uses: invoice_lines
SELECT * EXCLUDE (layout) FROM invoice_lines WHERE layout IN ('sales_a', 'sales_b')
