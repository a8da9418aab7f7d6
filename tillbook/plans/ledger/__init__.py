"""Jobs that convert ledger exports into accounting documents, then validate and post them."""
