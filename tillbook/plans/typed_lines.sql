-- Every raw bill line with its store, date and time typed; null where they are invalid.
SELECT
    * REPLACE (
        CASE
            WHEN alternatestorecode = 'HO' THEN 1
            WHEN regexp_full_match(alternatestorecode, '[0-9]{1,18}')
                THEN alternatestorecode::BIGINT
        END AS alternatestorecode,
        CASE
            WHEN regexp_full_match(billdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND NOT ends_with(billdate, '0000')
                THEN try_strptime(billdate, '%d/%m/%Y')::DATE
        END AS billdate,
        CASE
            WHEN regexp_full_match(billtime, '(0?[1-9]|1[0-2]):[0-5][0-9][AaPp][Mm]')
                THEN strptime(upper(billtime), '%I:%M%p')::TIME
        END AS billtime,
        trunc(quantity)::BIGINT AS quantity
    )
FROM sales_detail
