"""Jobs that ingest, clean and audit exports and landed files."""
