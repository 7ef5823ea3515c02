"""Ready-made jobs over a warehouse directory.

Every job has the signature ``job(spark, warehouse_dir, **params)`` and
returns a lazy DataFrame; parameters default to the dashboard's usual
request so a job can run unattended.  Jobs read the landed tables, apply
the operators and leave execution to Spark, with day filters written on
the raw time columns so they reach the Parquet scan.
"""
