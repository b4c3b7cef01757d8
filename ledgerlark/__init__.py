"""ledgerlark: Spark jobs that turn drifting apprentice files into one typed table and report on it.

Two workloads share the library:

* apprentice records that arrive as raw CSV files and workbooks in an object bucket, which are
  conformed to a declared contract, unioned, published as snapshots and reported on
  (growth, dashboard counts, quality reports);
* an order-line star schema behind a denormalised sales-line report and its rollups.

Everything is a function from DataFrames to DataFrames (or Columns to Columns), planned by Catalyst.
"""

__version__ = "0.1.0"
