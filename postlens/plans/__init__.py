"""Named jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

Some modules also hold a DuckDB statement per job that states the same result
over the same tables; the tests compare the two.
"""
