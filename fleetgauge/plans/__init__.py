"""Built-in queries over a telemetry directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``, unless given an
``output`` directory, and return the written data. They never modify the tables in ``data_dir``.

Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them. It is an
independent DuckDB reference implementation that the tests compare the query against.
"""
