"""Row-level cleaning operators: DataFrame in, DataFrame out.

Each operator adds columns or removes exact duplicates and otherwise leaves
the raw columns alone, so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.expressions import below_floor, col_of, utc_from_labelled_zone, wall_clock
from bozor.functions.schemas import MONEY


def dedup_exact(df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row over all columns, nulls equal.

    Rows that share a key but differ in any other column all stay: no field
    says which version is newer, so none is preferred. Spark plans this as a
    partial aggregate before the shuffle and a final one after it.

    With `cluster_by`, rows are hash-partitioned on those columns instead, and
    the deduplication runs inside each partition; later groupings and joins on
    the same columns then need no shuffle of their own. Use it only for keys
    spread evenly over rows (an order id), never for a hot key.
    """
    if cluster_by:
        return df.repartition(*cluster_by).dropDuplicates()
    return df.dropDuplicates()


def lookup_table(spark: SparkSession, mapping: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Flatten ``{canonical: [spellings]}`` into ``(city_variant, city_canonical)`` rows.

    The rows are inlined as a VALUES list, which plans as a local table scan
    (no Python RDD) and has a known, small size for broadcasting.
    """
    mapping = rules.CITY_SPELLINGS if mapping is None else mapping
    rows = [(variant, canonical) for canonical, variants in mapping.items() for variant in variants]
    variants = [variant for variant, _ in rows]
    if len(variants) != len(set(variants)):
        raise ValueError("a spelling maps to more than one city; the lookup join would multiply rows")
    schema = T.StructType(
        [T.StructField("city_variant", T.StringType(), False), T.StructField("city_canonical", T.StringType(), False)]
    )
    if not rows:
        return spark.createDataFrame([], schema)
    values = F.inline(F.array(*[F.struct(F.lit(v).alias("city_variant"), F.lit(c).alias("city_canonical")) for v, c in rows]))
    return spark.range(1).select(values)


def canonicalize(df: DataFrame, lookup: DataFrame, column: str = "city") -> DataFrame:
    """Attach ``city_variant`` and ``city_canonical`` by exact spelling; a miss gives nulls.

    A broadcast left join: the lookup is a fixed list of spellings, so its size
    does not grow with the data, and every customer row stays in place.
    """
    return df.join(F.broadcast(lookup), df[column] == lookup["city_variant"], "left")


def parse_wall_clocks(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn wall-clock text columns into TIMESTAMP_NTZ in place; bad text gives null."""
    return df.withColumns({name: wall_clock(name) for name in columns})


def normalize_to_utc(
    df: DataFrame,
    ts: str = "ordered_at",
    zone_col: str = "tz_label",
    zones: Iterable[str] = rules.CONVERTED_ZONES,
    output: str = "ordered_at_utc",
) -> DataFrame:
    """Add ``ordered_at_utc``: the time in UTC for rows labelled with a converted zone.

    `ts` may be text or TIMESTAMP_NTZ. Any other label, including another
    spelling of the same zone, or null, passes the parsed time through. The
    result never depends on the session time zone.
    """
    field = df.schema[ts].dataType
    parsed = wall_clock(ts) if isinstance(field, T.StringType) else F.col(ts)
    return df.withColumn(output, utc_from_labelled_zone(parsed, zone_col, zones))


def flag_below_floor(
    df: DataFrame,
    category: str = "category",
    price: str = "price_listed",
    floors: Mapping[str, Decimal | int | float] | None = None,
    output: str = "is_usd_error_detected",
) -> DataFrame:
    """Add a never-null flag: the price is strictly below its category label's floor."""
    floors = rules.CATEGORY_FLOORS if floors is None else floors
    return df.withColumn(output, below_floor(price, category, floors))


def repair_flagged_price(
    df: DataFrame,
    price: str = "price_listed",
    flag: str = "is_usd_error_detected",
    rate: Decimal | int = rules.USD_TO_UZS_RATE,
    output: str = "price_uzs_clean",
) -> DataFrame:
    """Add the repaired price: price x rate when flagged, else the price, in exact decimals."""
    repaired = (F.col(price) * F.lit(Decimal(str(rate)))).cast(MONEY)
    return df.withColumn(output, F.when(F.col(flag), repaired).otherwise(F.col(price).cast(MONEY)))


def scale_minor_units(
    df: DataFrame,
    amount: str = "amount",
    source: str = "source",
    divisors: Mapping[str, int] | None = None,
    output: str = "amount_uzs",
) -> DataFrame:
    """Add the amount in UZS: divided by the source's divisor when it has one, else unchanged.

    The source must match exactly; the currency column is never read.
    """
    divisors = rules.MINOR_UNIT_DIVISORS if divisors is None else divisors
    result: Column = F.col(amount).cast(MONEY)
    for key, divisor in divisors.items():
        scaled = (F.col(amount) / F.lit(Decimal(divisor))).cast(MONEY)
        result = F.when(F.col(source) == F.lit(key), scaled).otherwise(result)
    return df.withColumn(output, result)


def stamp_ingested(df: DataFrame, at: datetime | None = None, output: str = "silver_ingested_at") -> DataFrame:
    """Add one load time stamp to every row: `at`, or the query's start time."""
    value = F.lit(at).cast(T.TimestampType()) if at is not None else F.current_timestamp()
    return df.withColumn(output, value)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; feeds with different columns are an error."""
    if not feeds:
        raise ValueError("no feeds to union")
    first = set(feeds[0].columns)
    for feed in feeds[1:]:
        if set(feed.columns) != first:
            raise ValueError(f"feeds have different columns: {sorted(first)} vs {sorted(feed.columns)}")
    return reduce(DataFrame.unionByName, feeds)


def unmatched_rows(df: DataFrame, canonical: str = "city_canonical") -> DataFrame:
    """Rows the city lookup missed, null cities included."""
    return df.filter(F.col(canonical).isNull())


def flagged_rows(df: DataFrame, flag: str = "is_usd_error_detected") -> DataFrame:
    """Rows flagged as likely USD price errors."""
    return df.filter(F.col(flag))


def matches_city(column: Column | str, mapping: Mapping[str, Iterable[str]] | None = None) -> Column:
    """Whether a city equals one of the lookup spellings exactly (null is never a match)."""
    mapping = rules.CITY_SPELLINGS if mapping is None else mapping
    spellings = [v for variants in mapping.values() for v in variants]
    return F.coalesce(col_of(column).isin(spellings), F.lit(False))
