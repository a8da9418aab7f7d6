-- Each product's acute or chronic class, from its first row.
SELECT productcode, acutechronic
FROM chronic_products
QUALIFY row_number() OVER (PARTITION BY productcode ORDER BY row_pos) = 1
