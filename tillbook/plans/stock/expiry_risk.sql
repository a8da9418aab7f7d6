-- uses: shop_batches, sale_lines
WITH RECURSIVE dated AS (
    SELECT
        storecode,
        productcode,
        try_strptime(expirydate, '%d/%m/%Y')::DATE AS expiry,
        sum(stock)::BIGINT AS stock
    FROM shop_batches
    WHERE storecode IS NOT NULL AND productcode IS NOT NULL AND stock > 0
        AND regexp_full_match(expirydate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND year(try_strptime(expirydate, '%d/%m/%Y')) > 0
    GROUP BY ALL
),
pace AS (
    SELECT storecode, productcode, sum(quantity)::BIGINT AS sold
    FROM sale_lines
    WHERE month = DATE '2023-05-01' AND quantity > 0
    GROUP BY ALL
),
lots AS (
    SELECT
        storecode, productcode, expiry AS expirydate, stock,
        coalesce(sold, 0) AS may_qty,
        greatest(expiry - DATE '2023-06-10', 0)::INT AS days_left,
        may_qty * days_left // 31 AS demand,
        row_number() OVER (PARTITION BY storecode, productcode ORDER BY expiry) AS place
    FROM dated
    LEFT JOIN pace USING (storecode, productcode)
),
walked AS (
    SELECT *, least(stock, demand) AS sellable, 0::BIGINT AS sold_before FROM lots WHERE place = 1
    UNION ALL
    SELECT lots.*, least(lots.stock, lots.demand - sold_before - sellable), sold_before + sellable
    FROM walked
    JOIN lots USING (storecode, productcode)
    WHERE lots.place = walked.place + 1
)
SELECT * EXCLUDE (demand, place, sold_before), stock - sellable AS at_risk FROM walked
