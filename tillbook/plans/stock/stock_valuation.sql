-- uses: shop_batches
SELECT
    alternatestorecode, storename, productcode, productname,
    coalesce(sum(stock), 0)::BIGINT AS stock,
    coalesce(sum(itemcost * stock), 0)::DECIMAL(18, 2) AS costval
FROM shop_batches
WHERE storename IS NOT NULL AND productcode IS NOT NULL AND productname IS NOT NULL
GROUP BY ALL
