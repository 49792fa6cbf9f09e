"""Entry points for all jobs and reports, reading their input tables from a data directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist output write it under
``target``, which defaults to scratch space. The ``*_sql`` modules are reference implementations in DuckDB SQL,
independent of the Spark code, and the tests compare the results of the two.
"""
