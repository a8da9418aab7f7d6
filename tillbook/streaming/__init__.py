"""Tables and reports that are updated incrementally as input arrives.

Exports can arrive months late and must still be included, so no watermark may drop them. State is
therefore persisted in date-partitioned tables, to which each micro-batch adds only its own rows,
rather than in executor state that would grow without bound.
"""
