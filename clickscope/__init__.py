"""clickscope: clickstream and transaction analytics on Spark.

Every analytic is a function from DataFrames to a DataFrame, built from
Spark SQL expressions so that Catalyst can prune, push down and plan it.
Stream forms live in :mod:`clickscope.streaming`; table-level jobs that read
a folder of Parquet tables live in :mod:`clickscope.jobs`.
"""

__version__ = "0.1.0"
