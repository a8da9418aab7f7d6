-- uses: landed_lines
-- The well-formed rows of history and policy files, as maps from column name to text and to number.
WITH headers AS (
    SELECT source_file, row_pos, [lower(replace(cell, ' ', '')) FOR cell IN cells] AS titles
    FROM landed_lines
    WHERE row_pos = CASE split_part(source_file, '/', 2)
        WHEN 'history' THEN 6
        WHEN 'masters' THEN 1
    END
)
SELECT
    source_file,
    landed_lines.row_pos,
    map(titles, [nullif(cell, '') FOR cell IN cells]) AS texts,
    map(titles, [
        CASE
            WHEN regexp_full_match(cell, '-?[0-9]{1,14}(\.[0-9]{1,2})?') THEN cell::DECIMAL(18, 2)
        END
        FOR cell IN cells
    ]) AS numbers
FROM landed_lines
JOIN headers USING (source_file)
WHERE landed_lines.row_pos > headers.row_pos AND line_text <> '' AND len(cells) = len(titles)
