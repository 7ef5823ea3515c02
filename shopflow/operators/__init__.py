"""DataFrame -> DataFrame building blocks.

Each operator is a plain function over DataFrames built from the Spark
DataFrame API.  Those without a sort, window or global limit work on
streaming DataFrames as well, so batch backfills and live jobs share them.
"""
