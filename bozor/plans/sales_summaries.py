"""Sales with every subtotal, and how prices drift, both from summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bozor.functions.schemas import MONEY
from bozor.operators.cleaning import dedup_exact
from bozor.operators.rollups import SUM_MONEY, customer_cities
from bozor.plans.silver import type_customers, type_orders
from bozor.session import lake_root
from bozor.sources.store import read_table, write_table
from bozor.sources.tables import read_raw

LG_BUYERS = 14  # buyer counts within about 1 %, and exact for small groups
PRICE_ACCURACY = 1_600  # ranks within about 0.2 % of a group
PRICE_STEPS = 200


def product_categories(products: DataFrame) -> DataFrame:
    """One row per product with its smallest category label."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def cube_of_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and buyers per city, category and month, with a row for every subtotal.

    Order lines are first summed per combination, with a sketch of the buyers;
    subtotals then merge these sums and sketches, so lines are never repeated
    for each level. A null city, category or month is a value of its own; the
    ``all_`` columns tell it from a subtotal.
    """
    per_order = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.to_date(F.trunc(F.min("ordered_at_utc"), "month")).alias("month")
    )
    placed = per_order.join(customer_cities(customers), "customer_id", "left")
    sold = lines.groupBy("order_id", "product_id").agg(F.sum("line_total_uzs").alias("revenue"), F.sum("quantity").alias("units"))
    detail = sold.join(placed, "order_id").join(product_categories(products), "product_id", "left")
    levels = ["city", "category", "month"]
    base = detail.groupBy(*levels).agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("units").alias("units"),
        F.hll_sketch_agg("customer_id", LG_BUYERS).alias("buyers"),
    )
    summed = {"city": "all_cities", "category": "all_categories", "month": "all_months"}
    return base.cube(*levels).agg(
        *[(F.grouping(level) == 1).alias(name) for level, name in summed.items()],
        F.sum("revenue").cast(SUM_MONEY).alias("revenue_uzs"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("long").alias("buyers"),
    )


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and buyers by city, category and month with every subtotal."""
    return cube_of_sales(
        dedup_exact(read_raw(spark, root, "raw_order_items")),
        type_orders(read_raw(spark, root, "raw_orders")),
        type_customers(read_raw(spark, root, "raw_customers")),
        read_raw(spark, root, "raw_products"),
    )


def monthly_prices(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(category, month, lines, prices): a quantile sketch of the unit prices of each category and UTC month."""
    dated = orders.groupBy("order_id").agg(F.to_date(F.trunc(F.min("ordered_at_utc"), "month")).alias("month"))
    sold = lines.join(dated.filter(F.col("month").isNotNull()), "order_id").join(product_categories(products), "product_id", "left")
    return sold.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double(F.col("unit_price_uzs").cast("double"), PRICE_ACCURACY).alias("prices")
    )


def price_drift(summaries: DataFrame) -> DataFrame:
    """Per category and month or quarter: lines, the median price, and how far prices moved since the period before.

    The drift is the largest difference between the shares of lines at or below
    a price (the Kolmogorov-Smirnov distance), taken at evenly spaced prices of
    both periods. Quarters merge the months' stored sketches.
    """
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.to_date(F.trunc("month", g)).alias("start")) for g in ("month", "quarter")]))
    periods = (
        summaries.withColumn("period", grains)
        .groupBy("category", F.col("period.grain").alias("grain"), F.col("period.start").alias("period_start"))
        .agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("prices", PRICE_ACCURACY).alias("prices"))
    )
    steps = F.array(*[F.lit(i / PRICE_STEPS) for i in range(1, PRICE_STEPS + 1)])
    period = Window.partitionBy("category", "grain").orderBy("period_start")
    priced = periods.withColumns(
        {"steps": F.kll_sketch_get_quantile_double("prices", steps),
         "median_uzs": F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).cast(MONEY)}
    ).withColumn("before", F.lag("steps").over(period))
    # Each of the evenly spaced prices adds a step to its own period's share; the other period's steps count against it.
    step = lambda column, size: F.transform(column, lambda price: F.struct(price.alias("price"), F.lit(size).alias("size")))
    points = F.concat(step("steps", 1), F.coalesce(step("before", -1), F.array().cast("array<struct<price: double, size: int>>")))
    keys = ["category", "grain", "period_start", "lines", "median_uzs", "first"]
    moved = priced.withColumn("first", F.col("before").isNull()).select(*keys, F.explode(points).alias("at"))
    moved = moved.groupBy(*keys, "at.price").agg(F.sum("at.size").alias("size"))
    difference = F.sum("size").over(Window.partitionBy(*keys).orderBy("price"))
    drift = F.when(~F.col("first"), F.max(F.abs("difference")) / PRICE_STEPS)
    return moved.withColumn("difference", difference).groupBy(*keys).agg(drift.alias("drift")).drop("first")


def price_drift_by_month(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store a price summary for each category and month, then compare months and quarters from these alone."""
    path = path or f"{lake_root(spark)}/summaries/monthly_prices"
    lines = dedup_exact(read_raw(spark, root, "raw_order_items"))
    write_table(monthly_prices(lines, type_orders(read_raw(spark, root, "raw_orders")), read_raw(spark, root, "raw_products")), path)
    return price_drift(read_table(spark, path))
