"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries run the operators and jobs with their standard settings. A query that runs a job creates a
scratch directory, which lasts until the application exits, and exports archived tables there as
the job's input files. Where a result can be specified exactly, the matching `_sql` module provides
a DuckDB reference query, and the tests compare the two.
"""
