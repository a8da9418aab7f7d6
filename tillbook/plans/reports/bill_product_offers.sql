-- uses: marked_lines
SELECT
    billdate, alternatestorecode, storecode, username, billnumber, productcode, productname,
    sum(amount)::DECIMAL(18, 2) AS amount,
    coalesce(sum(qty), 0)::DECIMAL(18, 4) AS qty,
    coalesce(sum(amount) FILTER (on_scheme), 0)::DECIMAL(18, 2) AS offersale,
    coalesce(sum(qty) FILTER (on_any_offer), 0)::DECIMAL(18, 4) AS offerqty,
    nullif(count(DISTINCT billnumber) FILTER (is_new), 0) AS newcustbill,
    coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(18, 2) AS newcustsale
FROM marked_lines
WHERE billnumber IS NOT NULL AND productcode IS NOT NULL AND productname IS NOT NULL
GROUP BY ALL
