-- uses: clean_lines
-- Lines of sale bills that took money.
SELECT * FROM clean_lines WHERE billseries = 'SC' AND amount > 0
