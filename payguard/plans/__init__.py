"""Named reports and jobs.

Each public function takes ``(spark, data_dir)``, reads the stored tables under
``data_dir`` and returns a DataFrame. Where a report's result can be stated in SQL,
the module carries that statement as a ``*_SQL`` constant over views named after the
stored tables; the test suite runs it in DuckDB and compares.
"""
