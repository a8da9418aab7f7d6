-- uses: offer_lines
SELECT
    billdate, alternatestorecode, storecode, username,
    coalesce(sum(qty), 0)::DECIMAL(18, 4) AS qty,
    coalesce(sum(amount) FILTER (on_scheme), 0)::DECIMAL(18, 2) AS offersale,
    coalesce(sum(qty) FILTER (on_any_offer), 0)::DECIMAL(18, 4) AS offerqty
FROM offer_lines
GROUP BY ALL
