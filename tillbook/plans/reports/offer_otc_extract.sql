-- uses: offer_lines, first_labels
SELECT
    source_file, row_pos, billdate, alternatestorecode, username,
    billnumber, productcode, productname, units AS quantity, amount,
    CASE WHEN on_any_offer THEN qty END AS offerqty,
    CASE WHEN on_scheme THEN amount END AS offersale,
    CASE WHEN contains(mislabel, 'OTC') THEN amount END AS otcsale,
    CASE WHEN contains(mislabel, 'OTC') THEN qty END AS otcqty,
    costofsale, basevalue
FROM offer_lines
LEFT JOIN first_labels USING (productcode)
