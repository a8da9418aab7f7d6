-- Cell positions of each ledger layout, counted from 0.
SELECT *
FROM (
    VALUES
        ('sales_a', 'invoice', 3, 3, 8, [17], NULL),
        ('sales_b', 'invoice', 4, 4, 7, [16], NULL),
        ('service_flat', 'invoice', NULL, 4, 14, [17], NULL),
        ('service_lines', 'invoice', 3, 3, 8, [17], NULL),
        ('purchase_a', 'bill', 4, 3, 8, [16, 20], NULL),
        ('purchase_b', 'bill', 4, 5, 8, [16], NULL),
        ('purchase_c', 'bill', 4, 5, 8, [16, 20], NULL),
        ('credit_a', 'credit_note', 2, 2, 12, [17], 3),
        ('credit_b', 'credit_note', 2, 2, 12, [21], 3),
        ('credit_c', 'credit_note', 4, 4, 10, [17], 5),
        ('debit_a', 'vendor_credit', 2, 2, 7, [], 3),
        ('debit_b', 'vendor_credit', 2, 2, 12, [], 3)
) AS layouts(layout, doc_kind, marker_at, number_at, rate_at, adjustments_at, cited_at)
