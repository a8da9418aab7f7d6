"""Transform ordered ledger exports into validated accounting documents and report on them."""
