-- uses: landed_lines
SELECT
    source_file, row_pos,
    c[1] AS c0, c[2] AS c1, c[3] AS c2, c[4] AS c3, c[5] AS c4, c[6] AS c5, c[7] AS c6,
    c[8] AS c7, c[9] AS c8, c[10] AS c9, c[11] AS c10, c[12] AS c11, c[13] AS c12, c[14] AS c13,
    c[15] AS c14, c[16] AS c15, c[17] AS c16, c[18] AS c17, c[19] AS c18, c[20] AS c19,
    c[21] AS c20, c[22] AS c21
FROM (SELECT *, [nullif(cell, '') FOR cell IN cells] AS c FROM landed_lines)
WHERE regexp_full_match(source_file, '[^/]+/ledgers/[^/]*\.csv') AND line_text <> ''
