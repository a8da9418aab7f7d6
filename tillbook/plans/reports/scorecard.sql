-- uses: monthly_scorecards
SELECT * FROM monthly_scorecards WHERE billdate BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
