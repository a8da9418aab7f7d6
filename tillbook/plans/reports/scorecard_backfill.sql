-- uses: monthly_scorecards
SELECT
    date_trunc('month', billdate)::DATE AS month,
    alternatestorecode,
    count(*) AS n_rows,
    cast_to_type(
        sum(COLUMNS(* EXCLUDE (billdate, alternatestorecode, storecode, username))),
        min(COLUMNS(* EXCLUDE (billdate, alternatestorecode, storecode, username)))
    )
FROM monthly_scorecards
GROUP BY 1, 2
