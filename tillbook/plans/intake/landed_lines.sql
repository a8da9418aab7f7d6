-- Every physical line of the landed CSV files, with its cells.
WITH texts AS (
    SELECT
        file_path,
        string_split(regexp_replace(decode(file_bytes), '^\x{FEFF}', ''), chr(10)) AS pieces
    FROM landing_files
    WHERE ends_with(file_path, '.csv')
),
numbered AS (
    SELECT
        file_path AS source_file,
        generate_subscripts(pieces, 1)::BIGINT AS row_pos,
        regexp_replace(unnest(pieces), '\r$', '') AS line_text
    FROM texts
)
SELECT
    *,
    [
        CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM numbered
