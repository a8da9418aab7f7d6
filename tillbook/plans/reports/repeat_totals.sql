-- uses: repeat_lines, first_labels
-- The repeat-customer report for each choice of exports.
SELECT
    exports, billdate, alternatestorecode, username, month,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    coalesce(sum(amount) FILTER (is_repeat), 0)::DECIMAL(18, 2) AS repeatsale,
    count(DISTINCT customercode) FILTER (is_repeat) AS repeatbills,
    coalesce(
        sum(amount) FILTER (is_repeat AND mislabel IN ('Generic Medicine', 'Private Labels')), 0
    )::DECIMAL(18, 2) AS repeatgenericsale
FROM repeat_lines
LEFT JOIN first_labels USING (productcode)
GROUP BY ALL
