-- uses: shop_batches
-- Units per counter and product.
SELECT storecode, productcode, coalesce(sum(stock), 0)::BIGINT AS stock
FROM shop_batches
WHERE storecode IS NOT NULL AND productcode IS NOT NULL
GROUP BY ALL
