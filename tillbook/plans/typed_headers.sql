-- Every raw bill header with its date typed; null where it is invalid.
SELECT
    * REPLACE (
        CASE
            WHEN regexp_full_match(billdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND NOT ends_with(billdate, '0000')
                THEN try_strptime(billdate, '%d/%m/%Y')::DATE
        END AS billdate
    )
FROM sales_abstract
