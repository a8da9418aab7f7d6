"""DataFrame-to-DataFrame transformations, independent of table names and output paths."""
