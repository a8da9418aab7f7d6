-- uses: typed_headers
-- Complete headers of sale bills that took money.
SELECT *
FROM typed_headers
WHERE billseries = 'SC'
    AND amount > 0
    AND storecode IS NOT NULL
    AND billnumber IS NOT NULL
    AND billdate IS NOT NULL
    AND alternatestorecode <> ''
    AND storename <> ''
