-- uses: product_movement
SELECT row_number() OVER (ORDER BY alternatestorecode, productcode)::INT AS row_no, *
FROM product_movement
QUALIFY row_no <= 5
