-- uses: purchase_bills, posting_failures
SELECT *
FROM purchase_bills
WHERE bill_number IN (SELECT doc_number FROM posting_failures WHERE doc_kind = 'bill')
