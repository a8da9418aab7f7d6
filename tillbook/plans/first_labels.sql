-- Each product's label, from its first row.
SELECT productcode, mislabel
FROM product_labels
QUALIFY row_number() OVER (PARTITION BY productcode ORDER BY row_pos) = 1
