-- The batches that shops hold, with their reporting store as a number.
SELECT
    * REPLACE (try_cast(replace(alternatestorecode, 'HO', '1') AS BIGINT) AS alternatestorecode)
FROM batch_stock
WHERE regexp_full_match(batch_stock.alternatestorecode, 'HO|[0-9]{1,18}')
