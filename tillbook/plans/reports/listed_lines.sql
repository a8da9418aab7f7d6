-- uses: offer_lines
-- Sale lines with whether their product is on the stocking policy and on the multivitamin list.
SELECT
    *,
    EXISTS (
        FROM stock_policy AS p
        WHERE p.storecode = line.storecode AND p.productcode = line.productcode AND p.minstock > 0
    ) AS on_policy,
    EXISTS (FROM multivitamin_products AS m WHERE m.productcode = line.productcode) AS is_vitamin
FROM offer_lines AS line
