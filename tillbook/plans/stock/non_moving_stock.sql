-- uses: shop_batches, product_movement
WITH stocked AS (
    SELECT
        alternatestorecode,
        productcode,
        sum(stock)::BIGINT AS stock,
        coalesce(sum(itemcost * stock), 0)::DECIMAL(18, 2) AS costval
    FROM shop_batches
    WHERE productcode IS NOT NULL AND alternatestorecode <> 1
    GROUP BY ALL
)
SELECT
    stocked.*,
    coalesce(l4m_freq, 0) AS l4m_freq,
    avg_qty,
    coalesce(nm_category, 'Non-Moving') AS nm_category
FROM stocked
LEFT JOIN product_movement USING (alternatestorecode, productcode)
WHERE stock > 0
