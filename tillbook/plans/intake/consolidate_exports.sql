-- uses: landed_lines
SELECT
    source_file,
    row_number() OVER (PARTITION BY source_file ORDER BY landed_lines.row_pos) AS row_pos,
    split_part(source_file, '/', 1) AS site,
    split_part(source_file, '/', 3)[:-5] AS source_stem,
    line_text
FROM landed_lines
WHERE regexp_full_match(source_file, '[^/]+/exports/[^/]*\.csv')
    AND landed_lines.row_pos > 8
    AND line_text <> ''
