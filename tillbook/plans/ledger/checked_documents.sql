-- uses: owned_rows, current_masters, document_items
-- Every document with its fields and totals, and the reason if it is rejected.
WITH headers AS (
    SELECT
        source_file, header_pos, layout, doc_kind, party_kind,
        CASE
            WHEN layout = 'service_lines' THEN try_strptime(
                regexp_extract(cells[1], '^\x{FEFF}*(\d\d?/\d\d?/\d\d)$', 1), '%m/%d/%y'
            )
            WHEN layout = 'credit_a'
                THEN try_strptime(regexp_extract(cells[1], '^\d\d?/\d\d?/\d\d$'), '%d/%m/%y')
            ELSE try_strptime(regexp_extract(cells[1], '^\d\d?-[A-Za-z]{3}-\d\d$'), '%d-%b-%y')
        END::DATE AS doc_date,
        nullif(cells[number_at + 1], '') AS written_number,
        if(doc_kind = 'invoice', replace(written_number, '_', '-'), written_number) AS doc_number,
        nullif(cells[3], '') AS supplier_name,
        nullif(cells[cited_at + 1], '') AS reference_number,
        [cells[place + 1] FOR place IN adjustments_at IF cells[place + 1] <> ''] AS adjustments,
        coalesce(list_sum([try_cast(cell AS DECIMAL(18, 2)) FOR cell IN adjustments]), 0)
            ::DECIMAL(18, 2) AS adjustment,
        party.entry_value AS party_id,
        if(layout IN ('credit_a', 'credit_c'), taxed.entry_value, 'registered') AS tax_type
    FROM owned_rows AS header
    LEFT JOIN current_masters AS party
        ON party.master_kind = party_kind AND party.entry_name = header.entry_name
    LEFT JOIN current_masters AS taxed
        ON taxed.master_kind = 'tax_type' AND taxed.entry_name = header.entry_name
    WHERE row_kind = 'header'
),
contents AS (
    SELECT
        source_file,
        header_pos,
        count(*) AS n_items,
        sum(rate) AS rates,
        bool_or(item_id IS NULL) AS lacks_item,
        bool_or(slab IS NULL) AS lacks_slab,
        bool_or(rate IS NULL) AS lacks_rate
    FROM document_items
    GROUP BY ALL
)
SELECT
    headers.*,
    coalesce(n_items, 0) AS n_lines,
    (coalesce(rates, 0) + adjustment)::DECIMAL(18, 2) AS total,
    CASE
        WHEN doc_date IS NULL THEN 'bad_date'
        WHEN party_id IS NULL THEN 'unknown_party'
        WHEN tax_type IS NULL THEN 'unknown_tax_type'
        WHEN lacks_item THEN 'unknown_item'
        WHEN lacks_slab AND party_kind = 'vendor' THEN 'bad_slab'
        WHEN lacks_rate OR list_bool_or([
            NOT regexp_full_match(cell, '-?[0-9]{1,14}(\.[0-9]{1,2})?') FOR cell IN adjustments
        ]) THEN 'bad_amount'
    END AS reason
FROM headers
LEFT JOIN contents USING (source_file, header_pos)
