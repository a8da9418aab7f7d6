-- uses: repeat_totals
SELECT * EXCLUDE (exports) FROM repeat_totals WHERE exports = 'all'
