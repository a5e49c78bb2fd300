"""Named queries over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
files use a new folder under ``spark.checkpoint.dir``; call the underlying job in
:mod:`mealclock.plans` or :mod:`mealclock.streaming` to set the output folder yourself.

Each ``*_sql`` module holds the reference SQL (DuckDB dialect) for the matching query module. The
tests compare their results.
"""
