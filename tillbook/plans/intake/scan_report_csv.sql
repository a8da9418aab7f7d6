-- uses: headed_cells
SELECT
    source_file,
    row_pos,
    texts['alternatestorecode'] AS alternatestorecode,
    trunc(numbers['storecode'])::BIGINT AS storecode,
    texts['billdate'] AS billdate,
    texts['billtime'] AS billtime,
    texts['billseries'] AS billseries,
    texts['billnumber'] AS billnumber,
    texts['salesmanname'] AS salesmanname,
    trunc(numbers['customercode'])::BIGINT AS customercode,
    texts['customername'] AS customername,
    trunc(numbers['productcode'])::BIGINT AS productcode,
    texts['productname'] AS productname,
    texts['batch'] AS batch,
    texts['department'] AS department,
    texts['promotionname'] AS promotionname,
    numbers['quantity'] AS quantity,
    numbers['amount'] AS amount,
    numbers['tax'] AS tax,
    numbers['costofsale'] AS costofsale,
    numbers['basevalue'] AS basevalue
FROM headed_cells
WHERE regexp_full_match(source_file, '[^/]+/history/WS_[A-Z][a-z]{2}_[0-9]{4}_Detail\.csv')
