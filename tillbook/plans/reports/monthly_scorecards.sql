-- uses: user_sales, bill_size_mix
-- The scorecard of every calendar month.
SELECT * FROM user_sales JOIN bill_size_mix USING (billdate, alternatestorecode, username)
