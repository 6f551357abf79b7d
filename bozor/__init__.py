"""bozor: batch cleaning and reporting for an online shop's raw data, on Spark.

Raw extracts (customers, products, orders, order lines), payment-provider drop
files and an exported ad report are landed in a bronze layer, cleaned into
silver tables by composable DataFrame operators, exposed as SQL staging views,
and summarised by data-quality, payment-health and sales reports.

Layout:

- ``bozor.functions``: rule data (city spellings, price floors, rates) and
  column expressions built only from Spark built-ins.
- ``bozor.sources``: readers and writers for Parquet, JSON lines, whole-file
  JSON documents, CSV, JDBC and the silver store.
- ``bozor.operators``: DataFrame -> DataFrame cleaning, quality and
  aggregation operators.
- ``bozor.plans``: the silver jobs, staging views, reports and the full refresh.
- ``bozor.streaming``: incremental processing of payment drop files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
