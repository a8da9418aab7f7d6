"""Jobs that build the live tables of :mod:`tillbook.streaming` from historical data."""
