-- uses: sale_lines
-- Sale lines with their billed units, their quantity in packs and whether they are on offer.
SELECT
    *,
    CASE WHEN productcode = 3905 THEN 0 ELSE quantity END AS units,
    (units * CASE
        WHEN contains(promotionname, 'SCHEME') AND productcode IN (9944, 9947) THEN 0.2
        WHEN contains(promotionname, 'SCHEME') AND productcode = 15828 THEN 0.5
        ELSE 1.0
    END)::DECIMAL(18, 4) AS qty,
    contains(promotionname, 'SCHEME')
        AND productcode IN (9944, 4535, 15828, 18686, 18746, 18542, 18707, 9947) AS on_scheme,
    on_scheme OR (productcode = 18542 AND contains(promotionname, 'Disc 2 Perc')) AS on_any_offer
FROM sale_lines
