"""acctscope: customer-account analytics on Spark.

Search, data-quality profiling, duplicate-account detection and customer
profiles over large, messy account tables. Every operator takes and returns
DataFrames built from Spark's own expressions, so Catalyst plans the work and
the executors run it.
"""

__version__ = "0.1.0"
