"""Built-in queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries are evaluated as of ``common.NOW`` against ``common.BENCHMARK``. Queries that write use
copies in the shared scratch directory and never modify the input. For other dates and settings,
call the underlying operators and plans directly.

Where the result is exactly reproducible, a ``<QUERY>_SQL`` constant next to the query holds a
reference implementation in plain DuckDB SQL. The tests check that both give the same result.
"""
