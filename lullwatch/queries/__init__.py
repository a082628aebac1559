"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries run the operators and jobs on the tables of a `Dataset`, using the standard report
settings. Jobs write their output to a new scratch directory. Each package also contains reference
DuckDB `.sql` files, which the tests compare the query results against.
"""
