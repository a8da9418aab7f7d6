"""Ready-to-run jobs.

Each job is a function of ``(spark, data_dir)`` that reads the input tables from that directory and
returns its result. Dates, rules and the ``output_dir`` of jobs that write are optional arguments.
Without an ``output_dir``, a job writes to a temporary directory scoped to the application.
"""
