"""Reports on bill lines and bill headers.

Unless documented otherwise, ``lines`` is the result of ``cleaning.clean_lines`` (or the stored fact
table, which has the same columns) and ``headers`` is the result of ``cleaning.filter_valid_headers``.
"""
