"""Batch jobs and reports.

Each is available as a reusable DataFrame function and as an entry point that takes
``(spark, data_dir)`` and reads the raw tables from that directory. Entry points that write output
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each package's ``sql`` module computes the same results in plain DuckDB SQL. It is an independent
reference implementation that the tests compare against; no job uses it.
"""
