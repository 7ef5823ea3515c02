"""shopflow: real-time shop analytics on Spark.

Turns collected app logs and the shop database's change log into the
tables a shop dashboard serves: daily active devices, hourly revenue,
coupon-abuse alerts and an enriched, searchable sale-detail table.

Layout:
    sources/    table and stream readers for the landed inputs
    functions/  column expressions (time, text, JSON, percentages)
    operators/  DataFrame -> DataFrame building blocks, batch and stream alike
    plans/      ready-made jobs: (spark, warehouse_dir, **params) -> DataFrame
    streaming/  Structured Streaming jobs with idempotent, resumable sinks
"""

__all__ = ["session"]
