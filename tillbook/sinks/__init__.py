"""Writers for reports, stored tables, JSON documents and the accounting service."""
