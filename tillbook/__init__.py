"""Sales reports, stock analysis and ledger conversion for a retail chain, on Apache Spark."""

__version__ = "0.2.0"
