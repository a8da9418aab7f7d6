-- uses: clean_lines
WITH priced AS (
    SELECT
        source_file, row_pos, line.alternatestorecode, line.billdate, line.billnumber,
        line.productcode, raw.quantity, line.amount, month,
        (raw.quantity::DECIMAL(38, 2) * 100)::HUGEINT AS hundredths,
        ((line.amount::DECIMAL(38, 2) * 20000)::HUGEINT + hundredths) // (2 * hundredths) AS cents,
        (cents::DECIMAL(36, 0) * 0.01)::DECIMAL(20, 2) AS unit_price
    FROM clean_lines AS line
    JOIN sales_detail AS raw USING (source_file, row_pos)
    WHERE line.billseries = 'SC' AND line.productcode IS NOT NULL
        AND line.amount > 0 AND raw.quantity > 0
),
usual AS (
    SELECT
        productcode,
        month,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price,
        count(*) AS n_peers
    FROM priced
    GROUP BY ALL
)
SELECT
    * EXCLUDE (month, hundredths, cents),
    if(unit_price > usual_price, 'high', 'low') AS direction
FROM priced
JOIN usual USING (productcode, month)
WHERE n_peers >= 3 AND (unit_price > 3 * usual_price OR usual_price > 3 * unit_price)
