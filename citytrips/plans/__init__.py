"""Batch jobs. Each one takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables. Jobs that persist output or read the warehouse also take
``lake_dir``, the root of all stored tables and models; jobs on the same lake share state.
Without it, a job starts from the input tables and writes to a new directory under
``spark.checkpoint.dir``.

Each job module has a matching ``*_sql`` module with equivalent DuckDB reference queries. The tests
compare their results.
"""
